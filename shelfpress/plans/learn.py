"""ML jobs that impute the values some shops omit, using models trained on the shops that provide them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions.text import MISSING, NO_COLOUR, word_set, word_set_id
from shelfpress.operators import models as M
from shelfpress.operators.lookup import salted_join
from shelfpress.sources.tables import Tables
from shelfpress.workspace import (
    Location,
    materialize,
    resolve_output_folder,
    prepare_overwrite_path,
    write_table,
)


def _save_and_reload(model: PipelineModel, folder: Location) -> PipelineModel:
    """Save ``model`` and return the reloaded copy, as later runs will load it.

    A freshly fitted binary classifier holds a reference to the session, which cannot always be serialized for tasks.
    """
    model.write().overwrite().save(prepare_overwrite_path(folder / "model"))
    return PipelineModel.load((folder / "model").path)


def _predict_label(
    df: DataFrame, id_column: str, label: Column, folder: Location
) -> DataFrame:
    """Predict ``label`` from title and subtitle, writing the ``model``, ``predictions`` and test set ``accuracy``."""
    dataset = df.select(
        id_column,
        M.assign_split(label, F.col(id_column)).alias("split"),
        label.alias("label"),
        F.concat_ws(" ", "title", "subtitle").alias("text"),
    )
    model = write_table(
        M.fit_labeller(dataset.filter(F.col("split") == "train")), folder / "model"
    )
    predictions = write_table(M.apply_labeller(model, dataset), folder / "predictions")
    is_correct = (F.col("predicted") == F.col("label")).cast("double")
    test_predictions = predictions.filter(F.col("split") == "test")
    accuracy = test_predictions.agg(
        F.count("*").alias("n_test_rows"), F.avg(is_correct).alias("accuracy")
    )
    write_table(accuracy, folder / "accuracy")
    return predictions


def predict_colour_group(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a colour group for every stored product, mainly for the HTML shops, which never provide one."""
    colour = F.lower(F.trim("colours"))
    label = F.when(~colour.isin("", NO_COLOUR, MISSING), colour)
    folder = resolve_output_folder(spark, output, "predict_colour_group")
    return _predict_label(
        Tables(spark, data_dir)["stored_products"], "row_id", label, folder
    )


def predict_namespace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a namespace for every index record, mainly for those that lack one and so match no search."""
    folder = resolve_output_folder(spark, output, "predict_namespace")
    return _predict_label(
        Tables(spark, data_dir)["product_index"],
        "record_id",
        F.get("namespaces", 0),
        folder,
    )


def detect_soft_error_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_iterations: int = 50,
) -> DataFrame:
    """Train an error page classifier on HTTP status labels, and flag likely error pages served as a success.

    The ``model`` is saved, and the flagged pages are written to ``refetch``. If training has not converged after
    ``max_iterations``, a warning is logged and the model is used as is.
    """
    folder = resolve_output_folder(spark, output, "detect_soft_error_pages")
    fetched_pages = (
        Tables(spark, data_dir)
        .on_all_cores("captured_pages")
        .filter(F.isnotnull("html"))
    )
    label = F.col("status") >= 400
    pages = (
        M.build_page_featurizer()
        .transform(fetched_pages)
        .select(
            "page_id",
            "site",
            "url",
            M.assign_split(label, F.col("page_id")).alias("split"),
            label.alias("label"),
            "features",
        )
    )
    pages = materialize(pages.dropDuplicates(["page_id"]))

    model = M.fit_detector(pages.filter(F.col("split") == "train"), max_iterations)
    if model is None:
        scored = pages.withColumn("error_score", F.lit(0.0))
    else:
        classifier = _save_and_reload(model, folder).stages[-1]
        scored = classifier.transform(pages).withColumn(
            "error_score", vector_to_array("probability")[1]
        )
    scored = scored.withColumn(
        "suspect", (F.col("error_score") >= 0.5) & ~F.col("label").eqNullSafe(True)
    )
    write_table(
        scored.filter("suspect").select("page_id", "site", "url", "error_score"),
        folder / "refetch",
    )
    return scored.select("page_id", "split", "label", "error_score", "suspect")


def cluster_catalog_sections(
    spark: SparkSession,
    data_dir: str,
    n_sections: int = 12,
    seed: int = 0,
    max_iterations: int = 30,
) -> DataFrame:
    """Cluster the products of all shops into sections by text similarity, for a combined catalogue.

    Products with the same word set are clustered as one weighted row. If clustering has not converged after
    ``max_iterations``, a warning is logged and the sections are used as is.
    """
    products = Tables(spark, data_dir)["stored_products"].withColumn(
        "words", word_set("title", "subtitle")
    )
    products = materialize(
        products.select("row_id", "words", word_set_id("words").alias("set_id"))
    )
    word_sets = materialize(
        products.filter(F.size("words") > 0)
        .groupBy("set_id", "words")
        .agg(F.count("*").alias("weight"))
    )
    if word_sets.isEmpty():
        sections = word_sets.withColumn("section", F.lit(0))
    else:
        sections = M.cluster_word_sets(word_sets, n_sections, seed, max_iterations)
    product_word_counts = products.select(
        "set_id", "row_id", F.size("words").alias("n_words")
    )
    return salted_join(
        product_word_counts,
        M.with_section_similarity(sections),
        ["set_id"],
        spread_by=["row_id"],
    ).drop("set_id")
