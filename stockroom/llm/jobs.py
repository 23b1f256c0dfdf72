"""The corpus operators applied to the tables of a data folder, with standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import backoff_scores, bpe_lexicon, jaccard_join, language, line_quality, packing, piece_counts, pivot_search, token_files, url_filter
from stockroom.llm.common import scratch_path, tokenizer_json
from stockroom.llm.url_filter import Rule
from stockroom.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def judge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether line-first cleaning keeps it."""
    judged = line_quality.clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *[f"judged.base.{m}" for m in measures], "judged.base_failed", "judged.kept", "judged.lost")


def score_by_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the other documents."""
    return backoff_scores.score_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return pivot_search.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return piece_counts.count_pieces(read_table(spark, data_dir, "documents"), tokenizer_json(None, BYTE_VOCABULARY))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json(None, BYTE_VOCABULARY))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and describe every document as read back from them."""
    folder = scratch_path(spark, "token-files")
    shards = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_json(None, WORD_VOCABULARY))
    return token_files.read_documents(shards, folder)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    found = language.identify(docs, language.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_join.link_documents(read_table(spark, data_dir, "documents"), n=3, percent=90)


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_lexicon.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_json(None, WORD_VOCABULARY))
