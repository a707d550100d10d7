"""A training corpus from raw documents: filtered, deduplicated, without personal data, and packed.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again for the next stage.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.jaccard import similar_documents
from cartwise.llm.language import UNDETERMINED, identify_languages, train_language_model
from cartwise.llm.packing import pack_documents
from cartwise.llm.quality import quality_verdicts
from cartwise.llm.skew import sent_if_few
from cartwise.llm.surrogates import with_surrogates
from cartwise.llm.tokens import default_tokenizer
from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

#: A document goes if no language reaches this mean probability.
LEAST_LANGUAGE_SCORE = 0.4


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``lang``, with the whole row in ``document``, so that no column of its own can clash."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("document"))


def _beside_text(docs: DataFrame) -> DataFrame:
    """``text``, with all other columns in ``document``, so that a text reaches Python once and no column can clash."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _restored(rows: DataFrame, columns: list[str], changed: dict[str, Column]) -> DataFrame:
    """The ``columns`` that ``_beside_text`` put away, with some of them ``changed``."""
    kept = {"text": F.col("text")} | changed
    return rows.select(*[kept.get(c, F.col("document").getField(c)).alias(c) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality rules hold for good text.

    Each row is judged by itself, repeated ones too; null and empty texts go.
    """
    return quality_verdicts(_packed(docs), carried=["document"]).where("kept").select("document.*")


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents in a known language, and set ``lang`` to the language found.

    Rows without a ``lang`` are judged like others, by their text; null texts and those without a letter go.
    """
    found = identify_languages(_beside_text(docs), train_language_model(docs))
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return _restored(known, docs.columns, {"lang": F.col("lang_pred")})


def ngram_jaccard_join(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows with the same id and text one stays.  Rows without an id can't stand for a group: each
    different text of theirs stays.  Null and empty texts are no duplicates.
    """
    later = similar_documents(docs).where("doc_id > component_id").select("doc_id").distinct()
    rest = docs.join(sent_if_few(later, "later-copies"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = sent_if_few(repeated, "repeated-ids")
    again = rest.join(repeated, "doc_id", "left_semi").unionByName(rest.where("doc_id is null"))
    return rest.where("doc_id is not null").join(repeated, "doc_id", "left_anti").unionByName(
        again.dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def pii(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates; ``n_chars`` follows the new text.

    All rows stay, and null texts stay null.
    """
    clean = with_surrogates(_beside_text(docs), key=spark.conf.get("spark.cartwise.surrogateKey", "change this key"))
    return _restored(clean, docs.columns, {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)})


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048 tokens; null texts count as empty."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("n-gram Jaccard join", ngram_jaccard_join),
    ("PII", pii),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), run_dir(spark, name.replace(" ", "-").lower()))
    return docs
