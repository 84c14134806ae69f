"""Retail analytics over invoice lines.

The pipeline is: raw lines -> ``clean_transactions`` -> ``build_invoices``
-> reports. Lines and invoices keep every row, repeats included; nulls are
group values wherever a column is a grouping key. Money is decimal, so sums
are exact and equal amounts compare equal.

Everything here is built-in Spark: aggregations combine partially before
their shuffle, small reference tables are broadcast only under a checked
size, and global rankings run on pre-aggregated rows with their rank filter
pushed below the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    AMOUNT_TYPE,
    COUNTRY_ALIASES,
    SERVICE_CODES,
    bucket_index,
    customer_group,
    invoice_prefix,
    label_of,
    line_amount,
    map_values,
    product_type,
    thousands_label,
)
from tillroll.functions.joins import gather_by_key, join_dimension
from tillroll.sources.schemas import CLEAN_LINE_COLUMNS, INVOICE_COLUMNS, INVOICE_KEY

# Revenue bands of the country map: 0 to 300,000 pounds in steps of 50,000, then open.
REVENUE_BAND_SPLITS = (0, 50000, 100000, 150000, 200000, 250000, 300000, float("inf"))

# Purchase-count buckets of wholesale customers and their labels.
PURCHASE_SPLITS = (1, 2, 3, 4, 5, 6, 11, 16, 21, float("inf"))
PURCHASE_LABELS = ("1", "2", "3", "4", "5", "6-10", "11-15", "16-20", "21+")


def _sum_or_null(c: Column) -> Column:
    """Sum of the non-null values; null when there are none (SQL ``SUM``)."""
    return F.sum(c)


# --------------------------------------------------------------------------
# Lines
# --------------------------------------------------------------------------


def clean_transactions(
    lines: DataFrame,
    voids: DataFrame,
    country_aliases: dict[str, str] = COUNTRY_ALIASES,
) -> DataFrame:
    """Mark voided invoices, correct country names and derive the invoice prefix.

    ``invoice_status`` is 'Cancelled' when the invoice number equals, as
    exact text, a number in ``voids``; repeated voids change nothing because
    the void numbers are made distinct before the join. Every input line is
    kept once.
    """
    void_numbers = (
        voids.select("invoice_no").where(F.col("invoice_no").isNotNull()).distinct()
        .withColumn("invoice_status", F.lit("Cancelled"))
    )
    marked = join_dimension(lines, void_numbers, "invoice_no", "left")
    return marked.select(
        *[
            map_values("country", country_aliases).alias("country") if c == "country" else F.col(c)
            for c in CLEAN_LINE_COLUMNS
            if c != "invoice_prefix"
        ],
        invoice_prefix("invoice_no").alias("invoice_prefix"),
    )


def regular_sales(df: DataFrame) -> DataFrame:
    """Rows (lines or invoices) with neither a prefix letter nor a void status."""
    return df.where(F.col("invoice_prefix").isNull() & F.col("invoice_status").isNull())


def profile_columns(lines: DataFrame) -> DataFrame:
    """One-row profile: row count, exact distinct and null counts of key columns."""
    def missing(c: str) -> Column:
        return F.count_if(F.col(c).isNull()).cast("bigint")

    return lines.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        missing("invoice_no").alias("n_missing_invoices"),
        F.count_distinct("customer_id").alias("n_customers"),
        missing("customer_id").alias("n_missing_customers"),
        F.count_distinct("stock_code").alias("n_stock_codes"),
        missing("stock_code").alias("n_missing_stock_codes"),
        F.count_distinct("description").alias("n_descriptions"),
        missing("description").alias("n_missing_descriptions"),
        missing("quantity").alias("n_missing_quantity"),
        missing("unit_price").alias("n_missing_price"),
    )


def approx_profile_columns(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``profile_columns`` but with HyperLogLog++ distinct counts.

    With ``rsd`` = 0.01 the estimates stay well inside five percent of the
    exact counts; the null counts and the row count are exact. One pass,
    no distinct shuffle.
    """
    def missing(c: str) -> Column:
        return F.count_if(F.col(c).isNull()).cast("bigint")

    def approx(c: str) -> Column:
        return F.approx_count_distinct(c, rsd).cast("bigint")

    return lines.agg(
        F.count(F.lit(1)).alias("n_records"),
        approx("invoice_no").alias("n_invoices"),
        missing("invoice_no").alias("n_missing_invoices"),
        approx("customer_id").alias("n_customers"),
        missing("customer_id").alias("n_missing_customers"),
        approx("stock_code").alias("n_stock_codes"),
        missing("stock_code").alias("n_missing_stock_codes"),
        approx("description").alias("n_descriptions"),
        missing("description").alias("n_missing_descriptions"),
        missing("quantity").alias("n_missing_quantity"),
        missing("unit_price").alias("n_missing_price"),
    )


# --------------------------------------------------------------------------
# Invoices
# --------------------------------------------------------------------------


def build_invoices(clean: DataFrame) -> DataFrame:
    """Roll cleaned lines up to one row per (invoice, status, customer, country).

    One shuffle of the lines on the invoice number. The distinct code count is
    the size of the invoice's code set (bounded by the catalogue); a
    ``count(DISTINCT)`` would add a second shuffle on (key, stock_code).
    """
    return (
        gather_by_key(clean, "invoice_no").groupBy(*INVOICE_KEY)
        .agg(
            F.max("invoice_date").alias("invoice_date"),
            F.size(F.collect_set("stock_code")).cast("bigint").alias("line_items"),
            F.sum("quantity").cast("bigint").alias("item_quantity"),
            _sum_or_null(line_amount()).cast(AMOUNT_TYPE).alias("invoice_amount"),
        )
        .withColumn("invoice_prefix", invoice_prefix("invoice_no"))
        .select(*INVOICE_COLUMNS)
    )


def invoice_grain_check(invoices: DataFrame) -> DataFrame:
    """Invoice rows beside distinct invoice numbers; they differ for split invoices."""
    return invoices.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("invoice_no").alias("n_distinct_invoices"),
    )


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """All invoice rows whose number occurs on several rows, with that count.

    A window count per invoice number replaces the count-then-join-back: one
    shuffle on the number instead of two plus a join.
    """
    counted = invoices.withColumn(
        "n_rows", F.count(F.lit(1)).over(Window.partitionBy("invoice_no"))
    )
    return (
        counted.where(F.col("n_rows") > 1)
        .select("n_rows", *INVOICE_COLUMNS)
        .orderBy(F.desc("n_rows"), F.asc("invoice_no"))
    )


def invoice_type_summary(invoices: DataFrame) -> DataFrame:
    """Count and amount per prefix: null is 'Regular', 'C' 'Cancellation'."""
    return (
        invoices.groupBy("invoice_prefix")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("invoice_amount").cast(AMOUNT_TYPE).alias("amounts"),
        )
        .select(
            "invoice_prefix",
            F.when(F.col("invoice_prefix").isNull(), F.lit("Regular"))
            .when(F.col("invoice_prefix") == "C", F.lit("Cancellation"))
            .otherwise(F.col("invoice_prefix"))
            .alias("invoice_type"),
            "invoices",
            "amounts",
        )
    )


def largest_cancellations(invoices: DataFrame, k: int = 10) -> DataFrame:
    """'C' invoices whose amount ranks at most ``k`` ascending, ties kept.

    The rank filter is pushed below the single-partition sort, so each
    partition passes on at most its own k lowest rows plus ties.
    """
    candidates = invoices.where(
        (F.col("invoice_prefix") == "C") & F.col("invoice_amount").isNotNull()
    )
    ranked = candidates.withColumn(
        "amount_rank", F.rank().over(Window.orderBy(F.asc("invoice_amount")))
    )
    return (
        ranked.where(F.col("amount_rank") <= k)
        .select("amount_rank", *INVOICE_COLUMNS)
        .orderBy(F.desc("invoice_amount"), F.asc("invoice_no"))
    )


def match_cancellations_by_id(invoices: DataFrame) -> DataFrame:
    """Pair each 'C' invoice with the invoice numbered as it without its letter."""
    cancels = invoices.where(F.col("invoice_prefix") == "C").select(
        F.col("invoice_no").alias("cancel_no"),
        F.col("invoice_date").alias("cancel_date"),
        F.col("invoice_amount").alias("cancel_amount"),
        F.expr("substring(invoice_no, 2)").alias("target_no"),
    )
    originals = invoices.where(F.col("invoice_amount").isNotNull()).select(
        "invoice_no", "invoice_date", "invoice_amount"
    )
    return (
        cancels.join(originals, cancels["target_no"] == originals["invoice_no"], "inner")
        .select(
            "cancel_no", "cancel_date", "cancel_amount",
            "invoice_no", "invoice_date", "invoice_amount",
        )
        .orderBy(F.asc("cancel_amount"), F.asc("cancel_no"), F.asc("invoice_no"))
    )


def match_cancellations_by_amount(invoices: DataFrame, amounts: DataFrame) -> DataFrame:
    """Invoices of any type whose absolute amount is one of ``amounts.amount``.

    ``amounts`` is a table (typically the absolute amounts of
    ``largest_cancellations``); matching is a semi join on exact decimals.
    """
    wanted = amounts.select(F.col("amount").cast(AMOUNT_TYPE).alias("_abs")).distinct()
    keyed = invoices.withColumn("_abs", F.abs("invoice_amount"))
    return (
        join_dimension(keyed, wanted, "_abs", "left_semi")
        .orderBy(F.desc("_abs"), F.asc("invoice_no"))
        .select(*INVOICE_COLUMNS)
    )


def cancellation_amounts(cancellations: DataFrame) -> DataFrame:
    """Distinct absolute amounts of a set of cancellation invoices."""
    return cancellations.select(F.abs("invoice_amount").alias("amount")).distinct()


def regular_invoices(invoices: DataFrame) -> DataFrame:
    """Regular invoices labelled 'Retail' (no customer) or 'Wholesale'."""
    return regular_sales(invoices).withColumn("customer_group", customer_group())


def line_item_distribution(regular: DataFrame) -> DataFrame:
    """Number and value of regular invoices per (distinct products, buyer group)."""
    return (
        regular.withColumn(
            "susp_group",
            customer_group(retail="Suspected retail", wholesale="Suspected wholesale"),
        )
        .groupBy("line_items", "susp_group")
        .agg(
            F.count(F.lit(1)).alias("num_invoices"),
            F.sum("invoice_amount").cast(AMOUNT_TYPE).alias("invoice_amounts"),
        )
    )


def customer_group_summary(regular: DataFrame) -> DataFrame:
    """Invoice count and amount of retail versus wholesale regular invoices."""
    return (
        regular.withColumn("customer_group", customer_group())
        .groupBy("customer_group")
        .agg(
            F.count(F.lit(1)).alias("n_invoices"),
            F.sum("invoice_amount").cast(AMOUNT_TYPE).alias("invoice_amount"),
        )
    )


def revenue_by_country(regular: DataFrame) -> DataFrame:
    """Total amount of regular invoices per exact country text."""
    return regular.groupBy("country").agg(
        F.sum("invoice_amount").cast(AMOUNT_TYPE).alias("revenue")
    )


def country_revenue_bands(
    revenue: DataFrame,
    countries: DataFrame,
    splits: Sequence[float] = REVENUE_BAND_SPLITS,
) -> DataFrame:
    """Map data: listed countries with revenue, a revenue band and a pounds label."""
    known = join_dimension(
        revenue.where(F.col("revenue").isNotNull()),
        countries.select("country", "iso2", "region"),
        "country",
        "inner",
    )
    return known.select(
        "country",
        "iso2",
        "region",
        "revenue",
        bucket_index("revenue", splits).alias("band"),
        thousands_label("revenue").alias("label"),
    )


def unmatched_countries(revenue: DataFrame, countries: DataFrame) -> DataFrame:
    """Revenue countries whose exact text is not on the country list."""
    return join_dimension(revenue, countries.select("country"), "country", "left_anti").select(
        "country", "revenue"
    )


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------


def purchase_counts(regular: DataFrame) -> DataFrame:
    """Regular invoice rows per wholesale customer (partial counts before the shuffle)."""
    return (
        regular.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("num_invoices"))
    )


def purchase_frequency(regular: DataFrame) -> DataFrame:
    """Number of wholesale customers for each number of regular invoices."""
    return (
        purchase_counts(regular)
        .groupBy("num_invoices")
        .agg(F.count(F.lit(1)).alias("num_customers"))
    )


def purchase_frequency_buckets(
    regular: DataFrame,
    splits: Sequence[float] = PURCHASE_SPLITS,
    labels: Sequence[str] = PURCHASE_LABELS,
) -> DataFrame:
    """Wholesale customers per purchase-count bucket (1..5, 6-10, 11-15, 16-20, 21+)."""
    return (
        purchase_counts(regular)
        .withColumn("bucket", bucket_index("num_invoices", splits))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("num_customers"))
        .select("bucket", label_of("bucket", labels).alias("label"), "num_customers")
    )


def customer_summary(regular: DataFrame) -> DataFrame:
    """Per wholesale customer: invoices, spend, first purchase, spend per invoice."""
    return (
        regular.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("num_invoices"),
            F.sum("invoice_amount").cast(AMOUNT_TYPE).alias("amount_spent"),
            F.min("invoice_date").alias("first_purchase"),
        )
        .withColumn(
            "avg_purchase_value",
            F.col("amount_spent").cast("double") / F.col("num_invoices"),
        )
    )


def top_customers(summary: DataFrame, k: int = 10, min_invoices: int = 4) -> DataFrame:
    """Customers ranked at most ``k`` by spend that also have ``min_invoices``.

    Ranking covers all customers and happens before the invoice filter, so
    fewer than ``k`` rows may come back.
    """
    ranked = summary.withColumn(
        "spend_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("amount_spent")))
    )
    return ranked.where(
        (F.col("spend_rank") <= k) & (F.col("num_invoices") >= min_invoices)
    ).orderBy("spend_rank", "customer_id")


def customer_rfm(regular: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per wholesale customer.

    Recency counts days from the customer's last regular invoice to the
    latest regular invoice of anyone (a scalar subquery, no join);
    frequency is the customer's regular invoice rows; monetary their total.
    """
    latest = regular.agg(F.max("invoice_date")).scalar()
    return (
        regular.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("invoice_amount").cast(AMOUNT_TYPE).alias("monetary"),
        )
        .withColumn(
            "recency_days",
            F.datediff(F.to_date(latest), F.to_date("last_purchase")).cast("int"),
        )
        .select("customer_id", "recency_days", "frequency", "monetary",
                "first_purchase", "last_purchase")
    )


def monthly_revenue(regular: DataFrame) -> DataFrame:
    """Regular invoices and revenue per calendar month and buyer group."""
    return (
        regular.withColumn("month", F.trunc(F.to_date("invoice_date"), "month"))
        .withColumn("customer_group", customer_group())
        .groupBy("month", "customer_group")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("invoice_amount").cast(AMOUNT_TYPE).alias("revenue"),
        )
    )


# --------------------------------------------------------------------------
# Products
# --------------------------------------------------------------------------


def product_cancellations(clean: DataFrame) -> DataFrame:
    """Units sold on regular invoices beside units cancelled, per stock code.

    One aggregation over the cleaned lines with conditional sums, so every
    code is one partial row per task before the shuffle. ``cancel_rate`` is
    cancelled over sold units, null when nothing was sold.
    """
    regular = F.col("invoice_prefix").isNull() & F.col("invoice_status").isNull()
    cancel = F.col("invoice_prefix") == "C"
    per_code = clean.groupBy("stock_code").agg(
        F.sum(F.when(regular & (F.col("quantity") > 0), F.col("quantity"))).cast("bigint").alias("sold_quantity"),
        F.sum(F.when(cancel, -F.col("quantity"))).cast("bigint").alias("cancelled_quantity"),
        F.count_if(cancel).cast("bigint").alias("cancel_lines"),
    )
    return per_code.where(F.col("cancel_lines") > 0).withColumn(
        "cancel_rate",
        F.try_divide(F.col("cancelled_quantity").cast("double"), F.col("sold_quantity").cast("double")),
    )


def product_count(regular_lines: DataFrame) -> DataFrame:
    """Distinct stock codes, compared as exact text."""
    return regular_lines.agg(F.count_distinct("stock_code").alias("n_dist_products"))


def description_counts(regular_lines: DataFrame) -> DataFrame:
    """Lines per (stock_code, description), null description a value."""
    return regular_lines.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def description_conflicts(regular_lines: DataFrame, limit: int = 100) -> DataFrame:
    """Line counts per description of codes with several non-null descriptions."""
    counts = description_counts(regular_lines)
    per_code = Window.partitionBy("stock_code")
    flagged = counts.withColumn("n_desc", F.count("description").over(per_code))
    return (
        flagged.where(F.col("n_desc") > 1)
        .select("n_desc", "stock_code", "description", "n_rows")
        .orderBy(
            F.desc("n_desc"), F.asc("stock_code"), F.desc("n_rows"),
            F.asc_nulls_first("description"),
        )
        .limit(limit)
    )


def product_catalog(regular_lines: DataFrame, ties: str = "all") -> DataFrame:
    """Most frequent description of each stock code; null can win.

    ``ties="all"`` keeps every tied description (a code can have several
    rows). ``ties="first"`` keeps one: a non-null description before null,
    then the smallest by code point. The ranking runs on the per-(code,
    description) counts, never on lines.
    """
    counts = description_counts(regular_lines)
    if ties == "all":
        w = Window.partitionBy("stock_code").orderBy(F.desc("n_rows"))
        ranked = counts.withColumn("_r", F.rank().over(w))
    elif ties == "first":
        w = Window.partitionBy("stock_code").orderBy(
            F.desc("n_rows"), F.asc_nulls_last("description")
        )
        ranked = counts.withColumn("_r", F.row_number().over(w))
    else:
        raise ValueError(f"ties must be 'all' or 'first', not {ties!r}")
    return ranked.where(F.col("_r") == 1).select("stock_code", "description")


def canonicalize_descriptions(regular_lines: DataFrame, catalog_first: DataFrame) -> DataFrame:
    """Replace each line's description with its code's single catalogue entry.

    ``catalog_first`` must have one row per code (``product_catalog(...,
    ties="first")``) so no line is duplicated or lost.
    """
    names = catalog_first.select("stock_code", F.col("description").alias("_catalog_desc"))
    joined = join_dimension(regular_lines, names, "stock_code", "inner")
    return joined.select(
        *[
            F.col("_catalog_desc").alias("description") if c == "description" else F.col(c)
            for c in CLEAN_LINE_COLUMNS
        ]
    )


def product_lookup(
    catalog: DataFrame,
    families: Sequence[str] = (),
    codes: Sequence[str] = (),
    limit: int = 100,
) -> DataFrame:
    """Catalogue rows by five-character code family or exact code, else the first ``limit``."""
    if families or codes:
        cond = F.lit(False)
        if families:
            cond = cond | F.substring("stock_code", 1, 5).isin(list(families))
        if codes:
            cond = cond | F.col("stock_code").isin(list(codes))
        return catalog.where(cond).orderBy(
            F.asc("stock_code"), F.asc_nulls_first("description")
        )
    return catalog.orderBy(F.asc("stock_code"), F.asc_nulls_first("description")).limit(limit)


def product_type_counts(catalog: DataFrame) -> DataFrame:
    """Catalogue rows per product type (Variation / Regular)."""
    return (
        catalog.withColumn("product_type", product_type())
        .groupBy("product_type")
        .agg(F.count(F.lit(1)).alias("n_products"))
    )


def product_type_revenue(lines: DataFrame) -> DataFrame:
    """Sales amount per product type."""
    return (
        lines.withColumn("product_type", product_type())
        .groupBy("product_type")
        .agg(F.sum(line_amount()).cast(AMOUNT_TYPE).alias("sales_amount"))
    )


def product_sales(lines: DataFrame) -> DataFrame:
    """Sales amount per (stock_code, description)."""
    return lines.groupBy("stock_code", "description").agg(
        F.sum(line_amount()).cast(AMOUNT_TYPE).alias("sales_amount")
    )


def top_products(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` best (code, description) pairs by amount, ties broken by code, description."""
    return (
        product_sales(lines)
        .orderBy(
            F.desc_nulls_last("sales_amount"), F.asc("stock_code"),
            F.asc_nulls_first("description"),
        )
        .limit(n)
    )


def exclude_service_codes(lines: DataFrame, codes: Sequence[str] = SERVICE_CODES) -> DataFrame:
    """Drop postage, manual and fee lines (exact codes)."""
    return lines.where(~F.col("stock_code").isin(list(codes)))


def revenue_pareto(goods: DataFrame, k: int = 100) -> DataFrame:
    """Pareto table of products, for sales ranks up to ``k``.

    Per (code, description): amount, quantity, unweighted mean price and the
    share of the grand total rounded to 2 places; running amount and running
    share in rank order. The grand total is a scalar subquery (one partial
    aggregate per partition, no join). Rows ranked at most ``k`` are a
    prefix of the rank order, so
    the running sums are taken after the rank filter, on at most ``k`` rows
    plus ties, in one partition.
    """
    per_product = goods.groupBy("stock_code", "description").agg(
        F.sum(line_amount()).cast(AMOUNT_TYPE).alias("sales_amount"),
        F.sum("quantity").cast("bigint").alias("sales_quantity"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_price"),
    )
    total = goods.agg(F.sum(line_amount()).cast(AMOUNT_TYPE)).scalar()
    order = [
        F.desc_nulls_last("sales_amount"), F.asc("stock_code"), F.asc_nulls_first("description")
    ]
    ranked = per_product.withColumn(
        "sales_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("sales_amount")))
    ).where(F.col("sales_rank") <= k)
    # Hundredths of a percent, rounded half up once: whole halves of the total, in integers.
    halves = (F.abs("sales_amount").cast("decimal(30,3)") * F.lit(20000)).cast("decimal(38,3)")
    whole = F.abs(total).cast("decimal(34,3)")
    hundredths = F.when(whole != 0, F.call_function("div", halves + whole, whole * F.lit(2)))
    with_share = ranked.withColumn(
        "pct_of_total", F.signum("sales_amount") * F.signum(total) * hundredths / 100.0
    )
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_share.select(
        "stock_code",
        "description",
        "sales_amount",
        "sales_quantity",
        "avg_price",
        "pct_of_total",
        F.sum("sales_amount").over(running).cast(AMOUNT_TYPE).alias("cum_revenue"),
        F.sum("pct_of_total").over(running).alias("cum_pct"),
        "sales_rank",
    )


def top_products_by_group(goods: DataFrame, k: int = 10, group: str | None = None) -> DataFrame:
    """Top ``k`` descriptions by amount within 'Retail' and 'Wholesale', ties kept."""
    sales = (
        goods.withColumn("customer_group", customer_group())
        .groupBy("customer_group", "description")
        .agg(F.sum(line_amount()).cast(AMOUNT_TYPE).alias("sales_amount"))
    )
    if group is not None:
        sales = sales.where(F.col("customer_group") == group)
    w = Window.partitionBy("customer_group").orderBy(F.desc_nulls_last("sales_amount"))
    return (
        sales.withColumn("amount_rank", F.rank().over(w))
        .where(F.col("amount_rank") <= k)
        .orderBy("customer_group", "amount_rank", F.asc_nulls_first("description"))
    )
