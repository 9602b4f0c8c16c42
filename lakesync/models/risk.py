"""Risk models trained on Spark: persistent absence and phishing compromise.

Both build one feature row per subject with grouped aggregates and windows,
then fit a ``pyspark.ml`` logistic regression, which trains by distributed
gradient aggregation (no data leaves the executors).  Every subject is
scored; a deterministic hash of the subject id puts about a fifth of them in
a held-out split that is never trained on, so the returned frame carries its
own quality check (``evaluate``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.operators.merge import merge_newest
from lakesync.plans.attendance import KEY
from lakesync.plans.attendance_reports import possible_valid_marks
from lakesync.plans.campaigns import campaign_results, campaigns
from lakesync.plans.directory import users_flat
from lakesync.plans.mark_history import newest_marks, newness
from lakesync.sources.tables import read_table

HELD_OUT_SHARE = 0.2
MOST_IDLE_DAYS = 730
PERSISTENT_ABSENCE = 0.1
# What the absence model reads of a mark, and what tells the newer of two.
ABSENCE_COLUMNS = [
    KEY, "student_unique_id", "application_id", "academic_year_name", "date", "minutes_late", "is_present", "is_authorized_absent",
    "is_unauthorized_absent", "is_possible_attendance", "valid_mark", "record_changed_in_warehouse_datetime", "extraction_date_time",
]


def held_out(subject: Column, share: float = HELD_OUT_SHARE) -> Column:
    """True for a stable ~``share`` of subjects (hash of the id)."""
    bucket = F.pmod(F.xxhash64(subject), F.lit(10_000))
    return bucket < F.lit(int(share * 10_000))


def _fit_and_score(
    rows: DataFrame, numeric: list[str], categorical: list[str], label: str = "label"
) -> DataFrame:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    stages.append(VectorAssembler(inputCols=numeric + encoded, outputCol="features", handleInvalid="keep"))
    stages.append(LogisticRegression(labelCol=label, featuresCol="features", maxIter=25, regParam=0.01))
    # The feature rows feed several passes (indexing, each optimizer step,
    # scoring); keep them instead of re-deriving them from the marks each time.
    prepared = rows.fillna(0, subset=numeric).fillna("unknown", subset=categorical).persist()
    train = prepared.where(~F.col("held_out") & F.col(label).isNotNull())
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(prepared)
    return scored.withColumn("risk_score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", *[f"{c}__idx" for c in categorical], *encoded
    )


def evaluate(scored: DataFrame, label: str = "label") -> dict[str, float]:
    """Held-out area under ROC, accuracy, and the majority-class accuracy."""
    test = scored.where(F.col("held_out") & F.col(label).isNotNull())
    auc = BinaryClassificationEvaluator(
        labelCol=label, rawPredictionCol="risk_score", metricName="areaUnderROC"
    ).evaluate(test)
    stats = test.agg(
        F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy"),
        F.avg(F.col(label)).alias("positive_share"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    majority = max(stats["positive_share"] or 0.0, 1 - (stats["positive_share"] or 0.0))
    return {"auc": auc, "accuracy": stats["accuracy"], "majority": majority, "n": stats["n"]}


# ---------------------------------------------------------------- persistent absence


def absence_features(history: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per (student, year): early-year behaviour and the later-year outcome.

    Each academic year is cut at the median date of its marks; features come
    from marks before the cut, the label (absence rate at or above a tenth)
    from marks after it.
    """
    marks = possible_valid_marks(history).where(F.col("academic_year_name").isNotNull())
    cut = marks.groupBy("academic_year_name").agg(
        F.percentile_approx(F.unix_date("date"), 0.5, 1000).alias("cut_day")
    )
    dated = marks.join(cut, "academic_year_name").withColumn(
        "early", F.unix_date("date") < F.col("cut_day")
    )
    e, late = F.col("early"), ~F.col("early")

    def share(flag: str, part: Column) -> Column:
        return F.try_divide(
            F.count(F.when(part & F.coalesce(F.col(flag), F.lit(False)), 1)), F.count(F.when(part, 1))
        )

    per = dated.groupBy("student_unique_id", "academic_year_name").agg(
        F.count(F.when(e, 1)).alias("early_possible"),
        share("is_present", e).alias("early_present_rate"),
        share("is_unauthorized_absent", e).alias("early_unauthorised_rate"),
        share("is_authorized_absent", e).alias("early_authorised_rate"),
        F.try_divide(F.count(F.when(e & (F.col("minutes_late") > 0), 1)), F.count(F.when(e, 1))).alias(
            "early_late_rate"
        ),
        F.first("application_id", ignorenulls=True).alias("school"),
        F.count(F.when(late, 1)).alias("later_possible"),
        share("is_present", late).alias("later_present_rate"),
    )
    spans = enrolments.groupBy("student_unique_id").agg(F.count(F.lit(1)).alias("enrolment_spans"))
    label = F.when(
        F.col("later_possible") > 0,
        (F.round(F.lit(1.0) - F.col("later_present_rate"), 9) >= PERSISTENT_ABSENCE).cast("double"),
    )
    return (
        per.where(F.col("early_possible") > 0)
        .join(spans, "student_unique_id", "left")
        .withColumn("label", label)
        .withColumn("held_out", held_out(F.col("student_unique_id")))
    )


def absence_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every student and year; learns from the history and the extracts that followed it."""
    enrolments = read_table(spark, folder, "enrolments")
    history = read_table(spark, folder, "roll_call_history").select(*ABSENCE_COLUMNS)
    newer = newest_marks(read_table(spark, folder, "roll_call_extracts"), enrolments)
    rows = absence_features(merge_newest(history, newer, KEY, newness()), enrolments)
    numeric = [
        "early_possible",
        "early_present_rate",
        "early_unauthorised_rate",
        "early_authorised_rate",
        "early_late_rate",
        "enrolment_spans",
    ]
    scored = _fit_and_score(rows, numeric, ["school"])
    return scored.select(
        "student_unique_id", "academic_year_name", "held_out", "label", "risk_score", "prediction", *numeric
    )


# ---------------------------------------------------------------- phishing compromise


def compromise_examples(pages: DataFrame) -> DataFrame:
    """One row per (user, campaign) with what was known before that campaign.

    Earlier campaigns (by launch time) give the user's prior record; the
    label is whether the user was compromised in this campaign.
    """
    res = campaign_results(pages).select(
        F.col("simulationUser.userId").alias("user_id"),
        "simulation_id",
        F.coalesce(F.col("isCompromised"), F.lit(False)).cast("double").alias("label"),
        F.col("reportedPhishDateTime").isNotNull().cast("int").alias("reported"),
    ).where(F.col("user_id").isNotNull())
    launch = campaigns(pages).select(
        F.col("id").alias("simulation_id"), F.col("launchDateTime").alias("launched")
    )
    before = (
        Window.partitionBy("user_id")
        .orderBy(F.col("launched").asc_nulls_first(), "simulation_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        res.join(launch, "simulation_id", "left")
        .withColumn("prior_campaigns", F.count(F.lit(1)).over(before))
        .withColumn("prior_compromised", F.coalesce(F.sum("label").over(before), F.lit(0.0)))
        .withColumn("prior_reported", F.coalesce(F.sum("reported").over(before), F.lit(0)))
    )


def _account_attributes(pages: DataFrame) -> DataFrame:
    users = users_flat(pages)
    return users.select(
        "user_id",
        "user_principal_name",
        F.col("account_enabled").cast("int").alias("enabled"),
        F.col("mail").isNotNull().cast("int").alias("has_mail"),
        "job_title",
        "user_type",
        "primary_location",
        F.col("last_sign_in_datetime"),
    )


def compromise_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every account for the next exercise; trained on past results."""
    pages = read_table(spark, folder, "feed_pages")
    accounts = _account_attributes(pages).persist()
    exercises = read_table(spark, folder, "exercise_pages").select(pages.columns)
    past = compromise_examples(pages.unionByName(exercises)).persist()
    # Idle time is measured from the newest sign-in in the feed (one scalar).
    ref = accounts.agg(F.max("last_sign_in_datetime")).first()[0]
    # Accounts that never signed in count as idle for longest.
    idle = F.datediff(F.lit(ref), F.col("last_sign_in_datetime"))
    accounts = accounts.withColumn(
        "days_since_sign_in", F.least(F.coalesce(idle, F.lit(MOST_IDLE_DAYS)), F.lit(MOST_IDLE_DAYS)).cast("double")
    ).drop("last_sign_in_datetime")
    examples = past.join(accounts, "user_id", "inner")
    examples = examples.withColumn("held_out", held_out(F.col("user_id")))
    numeric = ["prior_campaigns", "prior_compromised", "prior_reported", "enabled", "has_mail", "days_since_sign_in"]
    categorical = ["job_title", "user_type", "primary_location"]
    stages_input = examples.select("user_id", "held_out", "label", *numeric, *categorical)
    history = past.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("prior_campaigns"),
        F.sum("label").alias("prior_compromised"),
        F.sum("reported").alias("prior_reported"),
    )
    upcoming = (
        accounts.join(history, "user_id", "left")
        .withColumn("held_out", F.lit(True))
        .withColumn("label", F.lit(None).cast("double"))
        .select("user_id", "held_out", "label", *numeric, *categorical)
    )
    everyone = stages_input.withColumn("scope", F.lit("past")).unionByName(
        upcoming.withColumn("scope", F.lit("next"))
    )
    scored = _fit_and_score(everyone, numeric, categorical)
    return scored.select("user_id", "scope", "held_out", "label", "risk_score", "prediction", *numeric, *categorical)
