"""Learned estimates on top of the reports: expected repair time, next month's failures
and likely part categories for free text the keyword rules cannot place.

Models are fitted with Spark MLlib, whose estimators aggregate over partitions, and
applied as DataFrame transformations; the forecast is a weighted aggregate per series.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (IDF, HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.functions.classify import with_description_category
from upkeep.functions.months import month_name
from upkeep.functions.rules import DEFAULT_CATEGORY
from upkeep.plans.failures import read_failures
from upkeep.plans.history import read_history, with_category

FACTORS = ["area", "site", "failure_type", "month_key"]


# ---------------------------------------------------------------- repair time

def with_month_key(failures: DataFrame) -> DataFrame:
    return failures.withColumn("month_key", F.coalesce(F.col("month_num").cast("string"), F.lit("NA")))


def fit_repair_time(failures: DataFrame, reg: float = 0.05):
    """Fit log(1 + minutes) as additive effects of area, site, failure type and month.

    All readable, non-negative repair times count. The Huber loss keeps typing errors such as
    100000 minutes from pulling the estimates. Returns the fitted pipeline and the spread of
    the residuals, taken from their quartiles for the same reason; no pipeline where no time can be read.
    """
    train = with_month_key(failures).where(F.col("repair_min") >= 0).withColumn("label", F.log1p("repair_min")).persist()
    if train.isEmpty():
        train.unpersist()
        return None, 0.0
    stages = [StringIndexer(inputCols=FACTORS, outputCols=[f"{c}_ix" for c in FACTORS], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in FACTORS], outputCols=[f"{c}_vec" for c in FACTORS],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_vec" for c in FACTORS], outputCol="features"),
              LinearRegression(loss="huber", regParam=reg, elasticNetParam=0.0, standardization=False)]
    model = Pipeline(stages=stages).fit(train)
    residual = F.col("label") - F.col("prediction")
    quartiles = model.transform(train).agg(F.percentile_approx(residual, [0.25, 0.75], 10000)).first()[0] or [0.0, 0.0]
    train.unpersist()
    # Quartiles of a normal distribution are 1.349 standard deviations apart.
    return model, (quartiles[1] - quartiles[0]) / 1.349


def expected_repair(failures: DataFrame, model, spread: float, k: float = 3.0) -> DataFrame:
    """Expected minutes of every failure, and whether its own are unusual.

    The fit gives the middle of the logarithm; the mean of the minutes themselves lies higher,
    by half the squared spread. Without a model nothing is expected, and only negative times are unusual.
    """
    keyed = with_month_key(failures)
    p = model.transform(keyed) if model else keyed.withColumn("prediction", F.lit(None).cast("double"))
    resid = F.log1p(F.greatest(F.col("repair_min"), F.lit(0.0))) - F.col("prediction")
    unusual = F.when(F.col("repair_min").isNotNull(),
                     (F.col("repair_min") < 0) | (F.abs(resid) > k * spread))
    return p.select("area", "site", "failure_type", "month_num", "repair_min",
                    F.expm1(F.col("prediction") + spread ** 2 / 2).alias("expected_min"), unusual.alias("unusual"))


def repair_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected repair minutes of every failure from its area, site, type and month, and
    whether the recorded time is unusual (negative, or far outside the expected spread)."""
    f = read_failures(spark, data_dir)
    model, spread = fit_repair_time(f)
    return expected_repair(f, model, spread)


# ---------------------------------------------------------------- failure forecast

def forecast_failures(failures: DataFrame, alpha: float = 0.3, through_month: int | None = None) -> DataFrame:
    """Next month's failures per canteen and area by simple exponential smoothing.

    Each series runs from its first month with failures to the last month of the log,
    with months without failures counted as 0. The smoothed level after month T is
    (1-a)^(T-f) * y_f + sum over t>f of a(1-a)^(T-t) * y_t, a weighted sum computed as
    one aggregate per series.
    """
    f = failures.where(F.col("month_num").isNotNull())
    if through_month is not None:
        f = f.where(F.col("month_num") <= through_month)
    counts = f.groupBy("site", "area", "month_num").agg(F.count(F.lit(1)).alias("y"))
    last = f.agg(F.max("month_num")).scalar()
    starts = counts.groupBy("site", "area").agg(F.min("month_num").alias("first"))
    grid = starts.select("site", "area", "first",
                         F.explode(F.sequence(F.col("first"), last)).alias("month_num"))
    filled = (grid.join(counts, ["site", "area", "month_num"], "left")
              .withColumn("y", F.coalesce("y", F.lit(0))))
    age = last - F.col("month_num")
    weight = F.when(F.col("month_num") == F.col("first"), F.pow(F.lit(1 - alpha), age)) \
        .otherwise(alpha * F.pow(F.lit(1 - alpha), age))
    return (filled.groupBy("site", "area")
            .agg(F.sum(weight * F.col("y")).alias("forecast"),
                 F.count(F.lit(1)).alias("months_observed"),
                 F.max_by("y", "month_num").cast("long").alias("last_count"))
            .select("site", "area", (last % 12 + 1).cast("int").alias("next_month_num"),
                    month_name(last % 12 + 1).alias("next_month_name"),
                    "forecast", "months_observed", "last_count"))


def failure_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of next month's failures per canteen and area."""
    return forecast_failures(read_failures(spark, data_dir))


# ---------------------------------------------------------------- part categories

ACCENTED, PLAIN = "áéíóúàèìòùâêîôûäëïöüãõñç", "aeiouaeiouaeiouaeiouaonc"


def folded(text: str) -> Column:
    """A text in lower case without accents, so that LÁMPARA and lampara are one word."""
    return F.translate(F.lower(text), ACCENTED, PLAIN)


def fit_categories(labelled: DataFrame, features: int = 1 << 18):
    """Multinomial naive Bayes over the words of request texts labelled by the rules.

    Words are hashed, so no vocabulary is gathered however many there are. Words that the
    labelled texts never use carry no weight. Without any text there is no model.
    """
    stages = [RegexTokenizer(inputCol="folded", outputCol="words", pattern=r"[^\p{L}0-9]+"),
              HashingTF(inputCol="words", outputCol="counts", numFeatures=features),
              IDF(inputCol="counts", outputCol="features", minDocFreq=1),
              StringIndexer(inputCol="category", outputCol="label"),
              NaiveBayes(smoothing=0.1, modelType="multinomial")]
    # The fit reads the texts once per stage; keep them for its duration only.
    labelled = labelled.withColumn("folded", folded("description")).persist()
    model = None if labelled.isEmpty() else Pipeline(stages=stages).fit(labelled)
    labelled.unpersist()
    return model


def predict_categories(model, rows: DataFrame, least_confidence: float = 0.8) -> DataFrame:
    """The most likely category of every text, or OTROS where its words do not decide or there is no model."""
    if model is None:
        return rows.withColumns({"confidence": F.lit(0.0), "predicted_category": F.lit(DEFAULT_CATEGORY)})
    labels = model.stages[3].labels
    out = IndexToString(inputCol="prediction", outputCol="likely", labels=labels)
    p = out.transform(model.transform(rows.withColumn("folded", folded("description"))))
    return (p.withColumn("confidence", F.array_max(vector_to_array("probability")))
            .withColumn("predicted_category", F.when(F.col("confidence") >= least_confidence, F.col("likely"))
                        .otherwise(F.lit(DEFAULT_CATEGORY))))


def training_categories(requests: DataFrame) -> DataFrame:
    """Requests labelled by the keyword rules, which may also match once accents are folded.

    Those that still match none are examples of OTROS: without them, words that only happen to
    stand beside a keyword would decide.
    """
    plain = with_description_category(requests.drop("category").withColumn("_plain", folded("description")), "_plain")
    return plain.drop("_plain")


def description_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely part category of every request: the keyword rule's category where one
    applies, otherwise the category a model trained on rule-labelled texts predicts."""
    h = with_category(read_history(spark, data_dir)).where(F.col("description").isNotNull())
    model = fit_categories(training_categories(h))
    p = predict_categories(model, h.withColumnRenamed("category", "rule_category"))
    final = F.when(F.col("rule_category") == DEFAULT_CATEGORY, F.col("predicted_category")) \
        .otherwise(F.col("rule_category"))
    return p.select("wonum", "description", "rule_category", "predicted_category", "confidence",
                    final.alias("category"))
