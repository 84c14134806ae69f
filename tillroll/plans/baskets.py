"""Basket and recommender jobs over a folder of tables.

Both start from the stored goods lines of the retail pipeline (regular
lines, catalogue descriptions, no service codes). Basket outputs (baskets,
itemsets, rules, network) and recommender outputs (ratings, item dictionary,
model, recommendations) are stored as committed stages, so the scoring
queries all read one fitted model.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.ml.fpm import FPGrowthModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets as bops
from tillroll.operators import recommend as rops
from tillroll.plans.retail import GOODS_LINES_SQL, RetailStages
from tillroll.sources import store


def stored_model(spark: SparkSession, stage_dir: str, kind, fit: Callable):
    """A fitted model of class ``kind``, saved once with a commit marker and loaded afterwards."""
    done = store.committed_attempt(spark, stage_dir)
    if done is None:
        done = store.new_attempt_dir(stage_dir)
        fit().save(done)
        store.write_text(spark, f"{done}/{store.SUCCESS}", "")
    return kind.load(done)


class BasketStages:
    """Stored stages of the basket job for one set of input files."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 min_support: float = 0.025, min_confidence: float = 0.5):
        self.retail = RetailStages(spark, data_dir)
        self.spark = spark
        self.min_support = min_support
        self.min_confidence = min_confidence
        self.tag = f"s{min_support}_c{min_confidence}"

    def _dir(self, name: str) -> str:
        return self.retail.stage_dir(f"baskets/{name}")

    @cached_property
    def baskets(self) -> DataFrame:
        return store.materialize(
            self.spark, self._dir("baskets"),
            lambda: bops.invoice_baskets(self.retail.goods_lines),
        )

    @cached_property
    def model(self) -> FPGrowthModel:
        """The mined itemsets with their counts; rules and reports are derived from them."""
        return stored_model(
            self.spark, self._dir(f"model_{self.tag}"), FPGrowthModel,
            lambda: bops.fit_itemsets(self.baskets, self.min_support, self.min_confidence))

    @cached_property
    def itemsets(self) -> DataFrame:
        return store.materialize(
            self.spark, self._dir(f"itemsets_s{self.min_support}"),
            lambda: bops.frequent_itemsets(self.model),
        )

    @cached_property
    def rules(self) -> DataFrame:
        return store.materialize(
            self.spark, self._dir(f"rules_{self.tag}"),
            lambda: bops.association_rules(self.model),
        )

    @cached_property
    def nodes(self) -> DataFrame:
        return store.materialize(
            self.spark, self._dir(f"rule_nodes_{self.tag}"),
            lambda: bops.rule_nodes(self.rules),
        )

    @cached_property
    def links(self) -> DataFrame:
        return store.materialize(
            self.spark, self._dir(f"rule_links_{self.tag}"),
            lambda: bops.rule_links(self.rules, self.nodes),
        )


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return BasketStages(spark, data_dir).baskets


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return BasketStages(spark, data_dir).itemsets


def itemset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return bops.itemset_report(BasketStages(spark, data_dir).itemsets)


def top_itemsets(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    return bops.top_itemsets(bops.itemset_report(BasketStages(spark, data_dir).itemsets), top)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return BasketStages(spark, data_dir).rules


def rule_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return BasketStages(spark, data_dir).nodes


def rule_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return BasketStages(spark, data_dir).links


def basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to stored baskets, itemsets, rules, nodes and links; returns the links."""
    stages = BasketStages(spark, data_dir)
    _ = stages.itemsets
    return stages.links


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets with their share of all baskets, from the stored counts."""
    stages = BasketStages(spark, data_dir)
    return bops.itemset_shares(stages.itemsets, stages.baskets)


class RecommenderStages:
    """Stored stages of the recommender job for one set of input files."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = 42):
        self.retail = RetailStages(spark, data_dir)
        self.spark = spark
        self.seed = seed

    def _dir(self, name: str) -> str:
        return self.retail.stage_dir(f"recommender/{name}")

    @cached_property
    def ratings(self) -> DataFrame:
        store.ensure_checkpoint_dir(self.spark)
        return store.materialize(
            self.spark, self._dir("ratings"),
            lambda: rops.implicit_ratings(self.retail.goods_lines),
        )

    @cached_property
    def items(self) -> DataFrame:
        return store.materialize(
            self.spark, self._dir("item_dictionary"), lambda: rops.item_dictionary(self.ratings)
        )

    @cached_property
    def model(self) -> ALSModel:
        store.ensure_checkpoint_dir(self.spark)
        return stored_model(self.spark, self._dir(f"model_seed{self.seed}"), ALSModel,
                            lambda: rops.fit_recommender(self.ratings, seed=self.seed))

    @cached_property
    def recommendations(self) -> DataFrame:
        return store.materialize(
            self.spark, self._dir(f"recommendations_seed{self.seed}"),
            lambda: rops.recommend_items(self.model, self.items),
        )


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return RecommenderStages(spark, data_dir).ratings


def item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RecommenderStages(spark, data_dir).items


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the model; returns its item factors beside code and description."""
    stages = RecommenderStages(spark, data_dir)
    factors = stages.model.itemFactors.withColumnRenamed("id", "stock_id")
    return factors.join(stages.items, "stock_id").select(
        "stock_id", "stock_code", "description", "features"
    )


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return RecommenderStages(spark, data_dir).recommendations


def recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to stored ratings, dictionary, model and recommendations."""
    return RecommenderStages(spark, data_dir).recommendations


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rops.purchase_history(RecommenderStages(spark, data_dir).ratings)


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = RecommenderStages(spark, data_dir)
    return rops.customer_recommendations(stages.model, stages.items, stages.ratings)


def recommender_evaluation(spark: SparkSession, data_dir: str, cutoff: str = "2022-01-01 00:00:00",
                           k: int = 5, seed: int = 42) -> DataFrame:
    """How well ``k`` recommendations from purchases before ``cutoff`` foresee the later ones.

    The model and the bestsellers beside it see only lines before the cutoff.
    """
    store.ensure_checkpoint_dir(spark)
    retail = RetailStages(spark, data_dir)
    goods = retail.goods_lines.where(F.col("customer_id").isNotNull())
    earlier = F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz")
    train = goods.where(earlier)
    ratings = store.materialize(
        spark, retail.stage_dir(f"recommender/ratings_before_{cutoff[:10]}_{cutoff[11:].replace(':', '')}"),
        lambda: rops.implicit_ratings(train))
    offered = spark.createDataFrame([], "customer_id int, stock_code string")
    if not ratings.isEmpty():
        offered = rops.recommend_items(rops.fit_recommender(ratings, seed), rops.item_dictionary(ratings), k)
    return rops.evaluate_recommendations(offered, rops.bestsellers(train, k), train, goods.where(~earlier), k)


# ---------------------------------------------------------------- equivalent SQL

INVOICE_BASKETS_SQL = f"""
SELECT invoice_no,
       list_sort(list_distinct(list(description))) AS items
FROM ({GOODS_LINES_SQL}) g
GROUP BY invoice_no
"""

def _apriori_sql(max_size: int) -> str:
    """Level-wise frequent itemsets: size k+1 candidates extend frequent k-sets."""
    levels = ["l1 AS MATERIALIZED (SELECT [item] AS items, item AS last, count(*) AS freq FROM exploded "
              "GROUP BY item HAVING count(*) >= (SELECT m FROM minc))"]
    for k in range(2, max_size + 1):
        levels.append(
            f"c{k} AS MATERIALIZED (SELECT list_append(p.items, s.last) AS items, s.last AS last "
            f"FROM l{k - 1} p JOIN l1 s ON s.last > p.last), "
            f"l{k} AS MATERIALIZED (SELECT items, last, count(*) AS freq FROM ("
            f"SELECT c.items, c.last, e.invoice_no FROM "
            f"(SELECT items, last, unnest(items) AS item FROM c{k}) c "
            f"JOIN exploded e ON e.item = c.item "
            f"GROUP BY c.items, c.last, e.invoice_no HAVING count(*) = {k}) x "
            f"GROUP BY items, last HAVING count(*) >= (SELECT m FROM minc))"
        )
    union = " UNION ALL ".join(f"SELECT items, freq FROM l{k}" for k in range(1, max_size + 1))
    return (
        f"WITH b AS MATERIALIZED ({INVOICE_BASKETS_SQL}), "
        "minc AS (SELECT ceil(0.025 * count(*)) AS m FROM b), "
        "exploded AS MATERIALIZED (SELECT invoice_no, unnest(items) AS item FROM b), "
        + ", ".join(levels)
        + f" {union}"
    )


# Frequent itemsets of up to six items at support 0.025 (Apriori in SQL).
FREQUENT_ITEMSETS_SQL = _apriori_sql(6)

ITEMSET_REPORT_SQL = f"""
SELECT array_to_string(items, '-') AS itemset, freq
FROM ({FREQUENT_ITEMSETS_SQL}) f WHERE len(items) >= 2
"""

TOP_ITEMSETS_SQL = f"""
SELECT * FROM ({ITEMSET_REPORT_SQL}) r ORDER BY freq DESC, itemset LIMIT 20
"""

ASSOCIATION_RULES_SQL = f"""
WITH f AS MATERIALIZED ({FREQUENT_ITEMSETS_SQL}),
n AS (SELECT count(*) AS n FROM ({INVOICE_BASKETS_SQL}) b),
rules AS (
  SELECT list_filter(s.items, lambda x: x <> y.item) AS ante, y.item AS consequent, s.freq AS freq_s
  FROM f s, (SELECT unnest(items) AS item, items AS src FROM f) y
  WHERE y.src = s.items AND len(s.items) >= 2
)
SELECT array_to_string(r.ante, ' + ') AS antecedent, r.consequent,
       r.freq_s / a.freq AS confidence,
       (r.freq_s / a.freq) / (c.freq / n.n) AS lift,
       r.freq_s / n.n AS support
FROM rules r JOIN f a ON a.items = r.ante JOIN f c ON c.items = [r.consequent], n
WHERE r.freq_s / a.freq >= 0.5
"""

RULE_NODES_SQL = f"""
WITH r AS ({ASSOCIATION_RULES_SQL}),
sides AS (SELECT consequent AS name, 0 AS side FROM r UNION ALL SELECT antecedent, 1 FROM r),
names AS (SELECT name, min(side) AS side FROM sides GROUP BY name)
SELECT name, '1' AS "group", CAST(row_number() OVER (ORDER BY side, name) - 1 AS BIGINT) AS row_id,
       20 AS size
FROM names
"""

RULE_LINKS_SQL = f"""
WITH r AS MATERIALIZED ({ASSOCIATION_RULES_SQL}), nd AS ({RULE_NODES_SQL})
SELECT r.antecedent, r.consequent, a.row_id AS antecedent_row_id, c.row_id AS consequent_row_id,
       r.confidence
FROM r LEFT JOIN nd a ON a.name = r.antecedent LEFT JOIN nd c ON c.name = r.consequent
"""

PURCHASE_HISTORY_SQL = f"""
SELECT CAST(customer_id AS INTEGER) AS customer_id, stock_code, description,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({GOODS_LINES_SQL}) g
WHERE customer_id IN (10007, 12353, 12361, 12367, 12401, 12441)
GROUP BY 1, 2, 3
"""

IMPLICIT_RATINGS_SQL = f"""
WITH r AS (
  SELECT CAST(customer_id AS INTEGER) AS customer_id, stock_code, description,
         CAST(sum(quantity) AS BIGINT) AS quantity
  FROM ({GOODS_LINES_SQL}) g WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
), ids AS (
  SELECT stock_code, CAST(row_number() OVER (ORDER BY stock_code) AS INTEGER) AS stock_id
  FROM (SELECT DISTINCT stock_code FROM r) c
)
SELECT r.customer_id, r.stock_code, r.description, r.quantity, ids.stock_id
FROM r JOIN ids USING (stock_code)
"""

ITEM_DICTIONARY_SQL = f"""
SELECT DISTINCT stock_id, stock_code, description FROM ({IMPLICIT_RATINGS_SQL}) r
"""

# The bestsellers' half of the evaluation, and whom it covers.
BESTSELLER_EVALUATION_SQL = f"""
WITH g AS MATERIALIZED (
  SELECT DISTINCT customer_id, stock_code, invoice_date < TIMESTAMP '2022-01-01' AS earlier
  FROM ({GOODS_LINES_SQL}) x WHERE customer_id IS NOT NULL
),
top AS (SELECT stock_code FROM g WHERE earlier GROUP BY 1 ORDER BY count(DISTINCT customer_id) DESC, 1 LIMIT 5),
hits AS (
  SELECT customer_id, count(top.stock_code) AS n
  FROM g LEFT JOIN top USING (stock_code)
  WHERE NOT earlier AND customer_id IN (SELECT customer_id FROM g WHERE earlier)
  GROUP BY 1
)
SELECT count(*) AS n_customers, avg(n / 5) AS popular_precision,
       avg(CASE WHEN n > 0 THEN 1 ELSE 0 END) AS popular_hit_rate
FROM hits
"""
