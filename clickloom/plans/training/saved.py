"""Training jobs that build on the pretrained ad models."""

from __future__ import annotations

import logging
import math

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import runtime
from clickloom.functions import interactions, scalars, sql, vectors
from clickloom.model import Task
from clickloom.operators import sampling
from clickloom.operators.fields import aggregate_fields
from clickloom.plans import datasets
from clickloom.plans.datasets import AD_DIM, AD_TABLES
from clickloom.plans.training import steps
from clickloom.sources import files, tables
from clickloom.sources.outputs import PendingVersion, Output
from clickloom.sources.weights import Weights, build_embedding_lookup, save_model
from clickloom.training.descent import DescentConfig, run_gradient_descent

log = logging.getLogger("clickloom")

KEY = "impression_id"
FINETUNING_CONFIG = DescentConfig(
    linear_rate=0.005, embedding_rate=0.01, layer_rate=0, initial_squares=0.1
)


def _read_labelled_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.AD_LOG.read_spread(spark, data_dir).filter(datasets.LABELLED_FILTER)


def deepfm_gradient_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: DescentConfig = DescentConfig(),
) -> DataFrame:
    """Train all weights of the pretrained DeepFM model with full-batch gradient descent, and save it as ``model``.

    Returns the mean log loss and gradient norm before the first step and after each step.
    """
    output = Output(spark, output_dir)
    pretrained = Weights.read(spark, data_dir).predictor(
        datasets.build_saved_ad_model("deepfm")
    )
    result = run_gradient_descent(
        pretrained,
        _read_labelled_ads(spark, data_dir),
        KEY,
        rule,
        output.path("checkpoints"),
        measure_last=True,
    )
    if all(math.isfinite(loss) for _, loss, _ in result.history):
        save_model(result.predictor, output.path("model"))
    else:
        log.warning(
            "the loss is no longer finite, so the model is not saved; lower the learning rates"
        )
    return runtime.create_small_dataframe(
        spark, result.history, "step int, log_loss double, gradient_norm double"
    )


def fm_finetune_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: DescentConfig = FINETUNING_CONFIG,
) -> DataFrame:
    """Fine-tune the pretrained factorisation machine's weights and embeddings with full-batch Adagrad.

    Writes ``embedding_weights``, a full copy of the saved table with the updated rows merged in,
    and returns its ad rows.
    """
    output = Output(spark, output_dir)
    saved_weights = Weights.read(spark, data_dir)
    pretrained = saved_weights.predictor(datasets.build_saved_ad_model("fm"))
    finetuned = run_gradient_descent(
        pretrained,
        _read_labelled_ads(spark, data_dir),
        KEY,
        rule,
        output.path("checkpoints"),
    ).predictor
    merged_df = saved_weights.embeddings.join(
        finetuned.embeddings.rows, ["table_name", "token"], "left"
    ).selectExpr(
        "table_name",
        "token",
        "double(coalesce(weights[0], linear_weight)) AS linear_weight",
        f"cast(coalesce(slice(weights, 2, {AD_DIM}), embedding) AS array<double>) AS embedding",
    )
    return output.table("embedding_weights", merged_df).filter(
        sql.is_in("table_name", AD_TABLES)
    )


def interaction_features_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Estimator | None = None,
) -> DataFrame:
    """Fit a Spark ML classifier (logistic regression by default) on features from the pretrained embeddings.

    ``features`` contains the summed linear weights, the bi-interaction vector and the 13 counts. The
    ``learner`` folder holds the fitted pipeline, which first log-transforms the heavy-tailed counts.
    A custom ``learner``, such as ``GBTClassifier()``, must output a ``probability`` column. If the training
    set is empty, no learner is saved and every prediction is 0.5; a warning and the ``training`` report flag this.
    """
    output = Output(spark, output_dir)
    aggregated_df = aggregate_fields(
        _read_labelled_ads(spark, data_dir),
        [KEY, "label", *tables.AD_DENSE],
        tables.AD_CATEGORIES,
        "ad/",
        build_embedding_lookup(
            tables.EMBEDDING_WEIGHTS.read(spark, data_dir), AD_TABLES
        ),
        linear=interactions.linear_term("linear_weight"),
        crossed=interactions.bi_interaction("embedding", AD_DIM),
    )
    features_expr = f"concat(array(linear), crossed, {sql.array(map(scalars.finite_or, tables.AD_DENSE))}) AS features"
    features_df = files.materialize(
        sampling.split(
            aggregated_df.selectExpr(KEY, "label", features_expr),
            KEY,
            steps.HOLDOUT_FRACTION,
        ),
        "features",
    )

    train_df = features_df.filter(F.col("subset") == sampling.TRAIN)
    train_count = train_df.count()
    output.report("training", {"rows": train_count, "learner_saved": train_count > 0})
    if not train_count:
        log.warning("no row trains, so no learner is saved and every prediction is 0.5")
        scored_df = features_df.withColumn("pred", F.lit(0.5))
    else:
        learner = learner or LogisticRegression(
            regParam=1e-4, tol=1e-4, family="binomial"
        )
        pipeline_model = _build_log_scaled_pipeline(learner).fit(train_df)
        pending_version = PendingVersion(spark, output.path("learner"))
        pipeline_model.save(f"{pending_version.folder.path}/stages")
        pending_version.commit()
        scored_df = pipeline_model.transform(features_df).select(
            *features_df.columns, vector_to_array(F.col("probability"))[1].alias("pred")
        )
    return steps.write_predictions_and_metrics(output, scored_df, [Task()]).selectExpr(
        KEY, "label", "features", steps.IS_TEST, "pred"
    )


def _build_log_scaled_pipeline(estimator: Estimator) -> Pipeline:
    """Build a pipeline that log-scales the counts in ``features`` and passes the assembled vector to the estimator."""
    components = vectors.components("features", 1 + AD_DIM + len(tables.AD_DENSE))
    input_exprs = {
        f"x{index}": expr if index <= AD_DIM else f"signum({expr}) * log1p(abs({expr}))"
        for index, expr in enumerate(components)
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in input_exprs.items())
    transformer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    assembler = VectorAssembler(inputCols=list(input_exprs), outputCol="inputs")
    return Pipeline(
        stages=[transformer, assembler, estimator.copy().setFeaturesCol("inputs")]
    )
