"""A learned ciphertext detector to replace the hand-written shape test.

The shape test errs both ways: plaintext such as ``Ref2024Account0012345678``
looks like Base64, while real ciphertext without a digit does not.  This
module learns the difference from the data instead:

* features are character-class statistics computed with built-in functions
  (length, share of capitals, lower case, digits, ``+/``, ``=`` and other
  characters, case and letter/digit switches per character, padding);
* the labelled corpus comes from columns that are known to be readable: never
  protected ones and backups.  Their texts, and reference codes made of the
  texts' words and the rows' numbers, are negatives; AES-ECB and AES-GCM
  ciphertexts of the texts under a training key are positives.  No label
  depends on a test of a value's shape;
* cells are split into training and held-out sets by a hash of the text they
  come from, so a text and its ciphertexts never straddle the split;
* a logistic regression (Spark ML, trained distributed) is scored on the
  held-out set next to the shape test.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.functions.cells import has_value, is_shaped
from cellguard.functions.ciphers import aes_ecb, aes_gcm
from cellguard.operators.audit import Target, unpack_cells
from cellguard.session import shared_dir

FEATURES = (
    "f_log_len",
    "f_upper",
    "f_lower",
    "f_digit",
    "f_b64sym",
    "f_pad",
    "f_other",
    "f_case_switch",
    "f_alnum_switch",
    "f_len_mod4",
    "f_ends_pad",
)
# A key used only to make training ciphertext; it protects nothing.
TRAINING_KEY = b"detector-train-k"


def _share(c: Column, pattern: str, n: Column) -> Column:
    return F.regexp_count(c, F.lit(pattern)) / n


def feature_columns(c: Column) -> list[Column]:
    n = F.greatest(F.length(c), F.lit(1))
    return [
        F.log1p(F.length(c)).alias("f_log_len"),
        _share(c, "[A-Z]", n).alias("f_upper"),
        _share(c, "[a-z]", n).alias("f_lower"),
        _share(c, "[0-9]", n).alias("f_digit"),
        _share(c, "[+/]", n).alias("f_b64sym"),
        _share(c, "=", n).alias("f_pad"),
        _share(c, "[^A-Za-z0-9+/=]", n).alias("f_other"),
        _share(c, "[a-z][A-Z]|[A-Z][a-z]", n).alias("f_case_switch"),
        _share(c, "[A-Za-z][0-9]|[0-9][A-Za-z]", n).alias("f_alnum_switch"),
        (F.length(c) % 4 == 0).cast("double").alias("f_len_mod4"),
        c.endswith("=").cast("double").alias("f_ends_pad"),
    ]


def reference_code(text: Column, number: Column) -> Column:
    """A readable code of 24 or 32 characters from a text's words and a number, such as ``JohnSmith000000000000123``."""
    words = F.left(F.regexp_replace(F.initcap(text), "[^A-Za-z0-9]", ""), F.lit(20))
    size = F.when(F.length(words) <= 14, F.lit(24)).otherwise(F.lit(32))
    return F.concat(words, F.lpad(number.cast("string"), size - F.length(words), F.lit("0")))


def labelled_cells(readable: Sequence[Target], bound: int = 10_000, test_share: float = 0.2) -> DataFrame:
    """value, label (1 = ciphertext), split ('train' / 'test') and the features of each value.

    ``readable`` names single-key tables and columns that hold plaintext for sure.
    About ``bound`` rows of each table are taken at most, those whose key has a low
    hash: eleven features need no more.  The corpus is written once to the checkpoint folder.
    """
    frames = []
    for t in readable:
        share = min(1.0, bound / max(1, t.df.count()))
        rows = t.df.where(F.pmod(F.xxhash64(*t.keys), F.lit(1 << 30)) < int(share * (1 << 30)))
        cells = unpack_cells(rows.select(*t.keys, *t.columns), t.keys, t.columns)
        frames.append(cells.where(has_value(F.col("value"))).select("value", F.col(t.keys[0]).cast("long").alias("number")))
    texts = reduce(DataFrame.unionByName, frames)
    held_out = F.pmod(F.xxhash64("value"), F.lit(1000)) < F.lit(int(test_share * 1000))
    value = F.col("value")
    labelled = [
        (value, 0.0),
        (reference_code(value, F.coalesce("number", F.lit(0))), 0.0),
        (aes_ecb(TRAINING_KEY).encrypt(value), 1.0),
        (aes_gcm(TRAINING_KEY).encrypt(value), 1.0),
    ]
    corpus = texts.select(
        F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.inline(F.array(*[F.struct(v.alias("value"), F.lit(label).alias("label")) for v, label in labelled])),
    )
    shared_dir(corpus.sparkSession)
    return with_features(corpus).checkpoint()


def with_features(df: DataFrame, value: str = "value") -> DataFrame:
    return df.select("*", *feature_columns(F.col(value)))


def train_detector(corpus: DataFrame) -> PipelineModel:
    """Fit scaler and logistic regression on the training split; the regression's tolerance ends the fit."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4),
        ]
    )
    return pipeline.fit(corpus.where(F.col("split") == "train"))


def decision(model: PipelineModel, value: Column) -> Column:
    """The fitted model as one built-in expression: true when the cell looks like ciphertext.

    The scaler divides each feature by its deviation and the logistic
    regression thresholds its margin at zero, so the whole model is a linear
    expression over the features.  Scoring this way needs no model UDF and
    stays inside whole-stage codegen.
    """
    scaler, regression = model.stages[1], model.stages[2]
    std = scaler.std.toArray()
    weights = regression.coefficients.toArray()
    margin = F.lit(float(regression.intercept))
    for feature, w, sd in zip(feature_columns(value), weights, std):
        if sd > 0:
            margin = margin + feature * F.lit(float(w / sd))
    return margin > F.lit(0.0)


def score(model: PipelineModel, df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``is_ciphertext`` (the model's call) for non-blank cells of ``value``."""
    return df.where(has_value(F.col(value))).withColumn("is_ciphertext", decision(model, F.col(value)))


def evaluate(model: PipelineModel, corpus: DataFrame) -> DataFrame:
    """Per split: cells, accuracy, and errors in both directions, of the model and of the shape test.

    False alarms are plaintext taken for ciphertext; missed cells are ciphertext taken for plaintext.
    """
    truth = F.col("label") == 1.0
    columns = [F.count(F.lit(1)).alias("cells"), F.count_if(truth).alias("ciphertext_cells")]
    for prefix, verdict in (("", F.col("is_ciphertext")), ("shape_test_", is_shaped(F.col("value")))):
        columns += [
            (F.count_if(verdict == truth) / F.count(F.lit(1))).alias(f"{prefix}accuracy"),
            F.count_if(verdict & ~truth).alias(f"{prefix}false_alarms"),
            F.count_if(~verdict & truth).alias(f"{prefix}missed"),
        ]
    return score(model, corpus).groupBy("split").agg(*columns)
