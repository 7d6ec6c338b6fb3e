"""Prepare a document table for language-model training, stage by stage.

`STAGES` lists the stages in order. Each takes (spark, docs, sf_dir), docs being
what the stage before kept, and returns a DataFrame; all but the last return the
columns of docs. `run` applies them to the documents in a folder and writes each
stage's result as Parquet, which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import find_contamination
from riskframe.llm.jobs import piece_model
from riskframe.llm.near_duplicates import near_duplicates
from riskframe.llm.personal_data import find_personal_data, redact
from riskframe.llm.quality import figures_of, fit_quality
from riskframe.llm.sentencepiece_codec import encode_texts
from riskframe.session import work_dir
from riskframe.sources.tables import read_table

#: The share of good documents that the quality stage may lose; its threshold is that quantile of their scores, or less.
LOST_GOOD_DOCUMENTS = 0.001


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, takes for bad."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs.select("doc_id", figures_of(F.col("text")).alias("figures")).join(labels, "doc_id"))
    return docs.filter(model.score(figures_of(F.col("text"))) >= model.threshold(LOST_GOOD_DOCUMENTS))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class; of repeated rows, one stays."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def with_findings(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of one struct `doc`, the document with all its columns, and the findings (text_key, ...) about its text.

    The struct keeps the documents' column names apart from those of the findings."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.md5("text").alias("text_key")).join(found, "text_key", "left")


def with_new_text(docs: DataFrame, marked: DataFrame, text: Column) -> DataFrame:
    """The columns of docs from the structs `doc`, with `text` in their text's place where it is not null; n_chars follows the text."""
    fields = {c: F.col(f"doc.`{c}`") for c in docs.columns}
    rows = marked.select("doc", text.alias("new_text"))
    fields["text"] = F.coalesce("new_text", fields["text"])
    if "n_chars" in fields:
        length = F.length("new_text").cast(docs.schema["n_chars"].dataType)
        fields["n_chars"] = F.coalesce(length, fields["n_chars"])
    return rows.select(*[value.alias(name) for name, value in fields.items()])


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5 % or more, and cut passages of 50 words or more from the others."""
    keyed = docs.select(F.md5("text").alias("text_key"), "text")
    found = (find_contamination(keyed, read_table(spark, sf_dir, "benchmark"), id_column="text_key").filter("clean_text IS NOT NULL")
             .groupBy("text_key").agg(F.first("contaminated").alias("contaminated"), F.first("clean_text").alias("clean_text")))
    kept = with_findings(docs, found).filter("contaminated IS NULL OR NOT contaminated")
    return with_new_text(docs, kept, F.col("clean_text"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind in angle brackets in the place of every piece of personal data; n_chars follows the text."""
    found = find_personal_data(docs).filter(F.size("spans") > 0).groupBy("text_key").agg(F.first("spans").alias("spans"))
    return with_new_text(docs, with_findings(docs, found), redact(F.col("doc.text"), F.col("spans")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the end of each token in its source text."""
    return encode_texts(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("personal data", redact_personal_data),
    ("sentencepiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline", sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
