"""Jobs of the corpus operators: functions of (spark, data_dir) over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.chat import format_trees, linear_trees, read_loss, read_turns
from riskframe.llm.collocations import collocations
from riskframe.llm.decontamination import find_contamination
from riskframe.llm.language_model import score_texts
from riskframe.llm.lexical_search import ranked_search
from riskframe.llm.licences import find_licences
from riskframe.llm.mixing import plan_mix
from riskframe.llm.near_duplicates import near_duplicates
from riskframe.llm.neighbours import nearest_neighbours
from riskframe.llm.personal_data import KINDS, find_personal_data
from riskframe.llm.quality import figures_of, fit_quality
from riskframe.llm.repeated_passages import repeated_passages
from riskframe.llm.sentencepiece_codec import decode_ids, encode_texts
from riskframe.operators.ranking import row_numbers
from riskframe.session import ensure_checkpoint_dir
from riskframe.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, on 4-word shingles at similarity 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document, in windows of 13 words: counts, and a digest of the items found."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def piece_model(tokenizer_dir: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its token ids and of the text decoded from them."""
    model = piece_model()
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation, and read turns and learned texts back from the result."""
    formatted = format_trees(linear_trees(turns))
    said = F.concat_ws("", F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = read_loss(F.col("formatted"), F.col("loss"))
    return formatted.select(F.col("tree").alias("conv_id"), F.size(read_turns(F.col("formatted"))).cast("bigint").alias("n_turns"),
                            F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("bigint").alias("loss_chars"),
                            F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))


def scored_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels; the rest is held out."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    figures = docs.select(F.col("doc_id").alias("id"), figures_of(F.col("text")).alias("figures")).checkpoint()
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = fit_quality(figures.filter(~held_out).join(labels, "id"))
    score = model.score(F.col("figures"))
    return figures.select(F.col("id").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                          score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that holds a licence notice, with its licence."""
    return find_licences(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, learned from six sevenths of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(docs, docs.filter(~held_out), piece_model())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed forms, and all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that several documents hold."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all sources of half as many words again as the documents hold, no document more than twice.

    In order of their names, null last, the sources weigh 3, 1 and 2 in turn."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    sources = docs.select("source", F.col("source").isNull().alias("unnamed")).distinct()
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("place") % 3 + 1).cast("int"))
    weights = row_numbers(sources, [], ["unnamed", "source"], "place").select("source", weight.alias("weight"))
    return plan_mix(docs, weights).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def phrases_of_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand phrases of each language whose words most belong together."""
    return collocations(read_table(spark, data_dir, "documents"))
