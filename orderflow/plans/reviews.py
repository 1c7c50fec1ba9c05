"""Review reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import epoch_seconds
from orderflow.operators.ranking import exact_median
from orderflow.plans.common import SCORES, delivered_orders, scored_valid_reviews
from orderflow.plans.fact import select_valid_reviews
from orderflow.sources.tables import Tables


def review_score_distribution(spark: SparkSession, source) -> DataFrame:
    """Count and share of each review score among valid reviews."""
    v = select_valid_reviews(Tables.of(spark, source).reviews)
    agg = v.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))
    # One row per score text remains; the total is a window over those rows.
    return agg.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy()))


REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT review_score, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM order_reviews WHERE length(order_id) = 32 GROUP BY review_score
"""

# Delivery delay bands in whole days (delivered date minus estimated date).
DELAY_BANDS = "early (< 0), on_time (0), 1-3, 4-7, 8+"


def delay_band(delay):
    return (F.when(delay < 0, "early").when(delay == 0, "on_time").when(delay <= 3, "1-3")
            .when(delay <= 7, "4-7").otherwise("8+"))


def review_score_by_delay(spark: SparkSession, source) -> DataFrame:
    """Mean review score and share of low scores per delivery delay band."""
    t = Tables.of(spark, source)
    d = delivered_orders(t).select(
        "order_id", F.datediff("delivered_date", "estimated_date").alias("delay"))
    j = d.join(scored_valid_reviews(t), "order_id")
    return j.groupBy(delay_band(F.col("delay")).alias("band")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score"),
        F.avg((F.col("score") <= 2).cast("double")).alias("low_share"))


REVIEW_SCORE_BY_DELAY_SQL = """
WITH d AS (SELECT order_id, CAST(substr(order_delivered_customer_date, 1, 10) AS DATE)
                            - CAST(substr(order_estimated_delivery_date, 1, 10) AS DATE) AS delay
           FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL
                              AND order_estimated_delivery_date IS NOT NULL),
r AS (SELECT order_id, CAST(review_score AS INTEGER) AS score FROM order_reviews
      WHERE length(order_id) = 32 AND review_score IN ('1','2','3','4','5'))
SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_time' WHEN delay <= 3 THEN '1-3'
            WHEN delay <= 7 THEN '4-7' ELSE '8+' END AS band,
       count(*) AS reviews, avg(score) AS mean_score, avg(CASE WHEN score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM d JOIN r ON d.order_id = r.order_id GROUP BY 1
"""


def review_response_time(spark: SparkSession, source) -> DataFrame:
    """Hours from review creation to answer per score: count, mean, exact median, max."""
    t = Tables.of(spark, source)
    r = (t.reviews.where(F.col("review_score").isin(SCORES)
                         & F.col("review_creation_date").isNotNull()
                         & F.col("review_answer_timestamp").isNotNull())
         .select("review_score", "review_id",
                 ((epoch_seconds("review_answer_timestamp") - epoch_seconds("review_creation_date"))
                  / 3600.0).alias("hours")))
    stats = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"))
    med = exact_median(r, ["review_score"], "hours", tiebreak=["review_id"])
    return stats.join(med, "review_score").select(
        "review_score", "reviews", "mean_hours", F.col("median").alias("median_hours"),
        "max_hours")


REVIEW_RESPONSE_TIME_SQL = """
WITH r AS (SELECT review_score,
                  (epoch(strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S'))
                   - epoch(strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'))) / 3600.0 AS hours
           FROM order_reviews
           WHERE review_score IN ('1','2','3','4','5') AND review_creation_date IS NOT NULL
             AND review_answer_timestamp IS NOT NULL)
SELECT review_score, count(*) AS reviews, avg(hours) AS mean_hours, median(hours) AS median_hours,
       max(hours) AS max_hours
FROM r GROUP BY review_score
"""


def review_complaint_words(spark: SparkSession, source) -> DataFrame:
    """How much more often bad reviews hold a word than good ones do.

    Bad reviews have 1 or 2 points, good ones 4 or 5. Words are runs of letters in lower case and
    count once per review, so a very common word is summed up before it is shuffled.
    """
    reviews = Tables.of(spark, source).reviews.where(
        (F.length("order_id") == 32) & F.col("review_comment_message").isNotNull()
        & F.col("review_score").isin("1", "2", "4", "5"))
    bad = F.col("review_score").isin("1", "2")
    n_bad, n_good = reviews.agg(F.count_if(bad), F.count_if(~bad)).first()
    letters = F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}+"), F.lit(0))
    words = reviews.select(bad.alias("bad"), F.explode(F.array_distinct(F.transform(letters, F.lower))).alias("word"))
    share = lambda count, total: F.try_divide(F.col(count).cast("double"), F.lit(float(total)))
    return (words.groupBy("word").agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews"))
            .withColumn("bad_share", share("bad_reviews", n_bad)).withColumn("good_share", share("good_reviews", n_good))
            .withColumn("lead", F.col("bad_share") - F.col("good_share")))


REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS id, review_score IN ('1', '2') AS bad, review_comment_message AS m
           FROM order_reviews WHERE length(order_id) = 32 AND review_comment_message IS NOT NULL
             AND review_score IN ('1', '2', '4', '5')),
n AS (SELECT count(*) FILTER (bad) AS b, count(*) FILTER (NOT bad) AS g FROM r),
w AS (SELECT DISTINCT id, bad, lower(unnest(regexp_extract_all(m, '\p{L}+'))) AS word FROM r)
SELECT word, count(*) FILTER (bad) AS bad_reviews, count(*) FILTER (NOT bad) AS good_reviews,
       count(*) FILTER (bad) / nullif(any_value(b), 0) AS bad_share,
       count(*) FILTER (NOT bad) / nullif(any_value(g), 0) AS good_share,
       count(*) FILTER (bad) / nullif(any_value(b), 0) - count(*) FILTER (NOT bad) / nullif(any_value(g), 0) AS lead
FROM w, n GROUP BY word
"""
