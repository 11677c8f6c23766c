"""Jobs over the corpus tables of a folder; each takes the session and the folder.

The folder holds ``documents``, ``benchmark``, ``labels``, ``pages`` and ``conversations`` as
Parquet.  Every job works on all rows and whole texts of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.chat_format import format_chats, read_learned, read_turns
from barlake.llm.collocations import mine_phrases
from barlake.llm.decontamination import benchmark_overlap
from barlake.llm.licenses import find_licenses
from barlake.llm.main_text import fit_blocks, made_up_pages, main_text
from barlake.llm.mixing import mix_sources
from barlake.llm.near_duplicates import near_duplicates
from barlake.llm.packing import pack_documents
from barlake.llm.quality_model import QualityModel, fit_quality, score_quality
from barlake.llm.quality_rules import adaptive_quality
from barlake.llm.sharding import balanced_shards
from barlake.llm.token_counts import count_tokens, read_ranks
from barlake.llm.whitening import whiten

#: Words per shingle and differing bits at most of near duplicates.
SHINGLE_WORDS, MAX_DISTANCE = 3, 3
#: Weights of the sources in turn, how often a text may repeat, words per block, and the seed.
MIX = {"weights": (5, 2, 1), "max_repeats": 3, "block_words": 64, "seed": 20}
LEAST_QUALITY = 0.3
SHARDS = 16
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_DISTANCE)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document.

    The vocabulary lies in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, tables_dir, "documents"), read_ranks(os.path.join(folder, VOCABULARY)))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or contains."""
    return find_licenses(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return (mix_sources(table(spark, tables_dir, "documents"), **MIX)
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality classifier, learned from all labelled documents that are not held out."""
    return fit_quality(docs, labels.where(~_held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a fifth of the ids is held out of training."""
    docs = table(spark, tables_dir, "documents")
    scored = score_quality(docs, quality_model(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and a digest of the items found."""
    found = benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of nearly equal bytes."""
    return shard_manifest(table(spark, tables_dir, "documents"))


def shard_manifest(docs: DataFrame) -> DataFrame:
    return balanced_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records and digest what is read back from the format.

    Returns per conversation the number of turns, a digest of all roles and texts, the length and
    digest of the text to learn, and the length of the format.
    """
    chats = format_chats(records).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface measures of every document and the verdict of the adaptive quality rules."""
    return adaptive_quality(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, tables_dir, "pages")
    texts = main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), fit_blocks(made_up_pages()), "page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 greatest principal components, scaled to variance one: a row for each."""
    rows = whiten(table(spark, tables_dir, "embeddings"))
    return (rows.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
                    "on.whitened", "on.explained", "identity_error"))


def document_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in full training sequences, with a checksum of its tokens.

    The vocabulary lies in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PACKING_VOCABULARY), encoding="utf-8") as file:
        pieces = pack_documents(table(spark, tables_dir, "documents"), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_id")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of two to five words in each language."""
    return mine_phrases(table(spark, tables_dir, "documents"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0
