"""Early-attrition risk: a logistic regression learned from past terminations.

Training rows are employees with a termination date, labelled by the early
attrition flag.  Features avoid anything that encodes the outcome (termination
date, tenure, active flag, the flag itself, lineage): experience, weekly
hours, rehire, age at the recent hire, hire month and year, and the
organisation and department as one-hot categories.  The regularisation
strength is chosen by cross-validated log loss over a grid whose strongest
value is close to predicting the base rate, so the model does not do worse
than the base rate when the features carry little signal.  Training and
scoring run as Spark ML stages on executors.
"""

from __future__ import annotations

from shiftledger.session import checkpointed
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["organization_name", "department_name"]
# Regularisation strengths tried; the best by cross-validated log loss is used.
REG_GRID = [0.003, 0.03, 0.3, 3.0, 30.0]
FOLDS = 3
NUMERIC = ["experience", "weekly_hours", "rehired", "age_at_hire", "hire_month", "hire_year",
           "experience_missing", "weekly_hours_missing"]


def features(dim: DataFrame) -> DataFrame:
    return dim.select(
        "client_employee_id", "term_date", "is_active", "is_early_attrition",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORIES],
        F.coalesce(F.col("years_of_experience").cast("double"), F.lit(0.0)).alias("experience"),
        F.col("years_of_experience").isNull().cast("double").alias("experience_missing"),
        F.coalesce(F.col("scheduled_weekly_hour").cast("double"), F.lit(0.0)).alias("weekly_hours"),
        F.col("scheduled_weekly_hour").isNull().cast("double").alias("weekly_hours_missing"),
        F.col("is_rehired").cast("double").alias("rehired"),
        F.coalesce(F.datediff("recent_hire_date", "dob") / F.lit(365.25), F.lit(0.0)).alias("age_at_hire"),
        F.coalesce(F.month("recent_hire_date").cast("double"), F.lit(0.0)).alias("hire_month"),
        F.coalesce(F.year("recent_hire_date").cast("double"), F.lit(0.0)).alias("hire_year"),
    )


def pipeline(reg_param: float = 0.05) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES],
                            outputCols=[f"{c}_oh" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_oh" for c in CATEGORIES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               elasticNetParam=0.0, standardization=True, maxIter=100)
    return Pipeline(stages=indexers + [encoder, assembler, model])


def training_rows(dim: DataFrame) -> DataFrame:
    f = features(dim).filter(F.col("term_date").isNotNull())
    return f.withColumn("label", F.col("is_early_attrition").cast("double"))


def log_loss(scored: DataFrame) -> float:
    """Mean log loss of ``risk`` against ``label``."""
    p = F.least(F.greatest(F.col("risk"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scored.agg(F.avg(loss)).first()[0]


def choose_reg_param(train: DataFrame) -> float:
    """The grid value with the lowest mean log loss over hash-assigned folds."""
    folded = train.withColumn("_fold", F.pmod(F.xxhash64("client_employee_id"), F.lit(FOLDS)))
    usable = [k for k in range(FOLDS)
              if _two_classes(folded.filter(F.col("_fold") != k)) and not folded.filter(F.col("_fold") == k).isEmpty()]
    best, best_loss = REG_GRID[-1], None
    for reg in REG_GRID if usable else []:
        losses = []
        for k in usable:
            fitted = pipeline(reg).fit(folded.filter(F.col("_fold") != k))
            held = folded.filter(F.col("_fold") == k)
            losses.append(log_loss(score(fitted, held).join(held.select("client_employee_id", "label"),
                                                            "client_employee_id")))
        mean = sum(losses) / len(losses)
        if best_loss is None or mean < best_loss:
            best, best_loss = reg, mean
    return best


def _two_classes(train: DataFrame) -> bool:
    return train.select("label").distinct().count() == 2


def fit(train: DataFrame, reg_param: float | None = None):
    train = checkpointed(train)
    return pipeline(reg_param if reg_param is not None else choose_reg_param(train)).fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("client_employee_id",
                         vector_to_array("probability")[1].cast("double").alias("risk"))


def early_attrition_risk(dim: DataFrame) -> DataFrame:
    """Risk of early attrition for every active employee without a termination date.

    With no terminations, or only one outcome among them, there is nothing to
    learn and every employee gets the observed rate (0 when there is none).
    """
    train = checkpointed(training_rows(dim))
    active = features(dim).filter(F.col("is_active") & F.col("term_date").isNull())
    if not _two_classes(train):
        rate = train.agg(F.avg("label")).first()[0] or 0.0
        return active.select("client_employee_id", F.lit(float(rate)).alias("risk"))
    return score(fit(train), active)
