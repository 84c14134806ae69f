"""DataFrame-in, DataFrame-out operators: retail, quality, baskets, recommend, prices, timeseries, arima."""
