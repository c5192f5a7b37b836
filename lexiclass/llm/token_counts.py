"""Token counts of whole texts behind a cache of content digests.

A text is encoded once per tokenizer version. Its count is stored under the
digest of the normalised text and the digest of the tokenizer file; later runs
join their documents to the stored counts and encode distinct misses only.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.storage import by_size, texts

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
BATCH_CHARS = 1_000_000
# The split pattern of byte-level vocabularies.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


def rank_encoder(spec: dict) -> Callable[[list[str]], list[int]] | None:
    """A faster encoder with the same results for plain byte-level BPE files, else None.

    It holds where no normaliser runs, the usual split pattern applies and every
    merge makes the next id, so that merging by id equals merging in file order.
    """
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    vocabulary = model.get("vocab", {})
    plain = (model.get("type", "BPE") == "BPE" and not spec.get("normalizer") and split.get("type") == "ByteLevel"
             and split.get("use_regex", True) and not split.get("add_prefix_space") and not model.get("ignore_merges")
             and not model.get("dropout") and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
             and all(x["special"] and not (x["lstrip"] or x["rstrip"] or x["single_word"]) for x in spec["added_tokens"])
             and all(vocabulary.get("".join(m)) == 256 + n for n, m in enumerate(merges)))
    if not plain:
        return None
    import tiktoken

    symbols, special = byte_symbols(), {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): n for token, n in vocabulary.items() if token not in special}
    encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda batch: [len(encoding.encode(text, allowed_special="all")) for text in batch]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts for a ``.json`` or ``.model`` tokenizer file."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            if quick := rank_encoder(json.load(file)):
                return quick
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda batch: [len(x.ids) for x in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda batch: [len(x) for x in model.encode(batch, num_threads=1)]
    raise ValueError(f"not a tokenizer file: {path}")


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file, so that another vocabulary never finds old counts."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``digest, n_tokens`` stored for one tokenizer; a cache not yet written is empty."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs that append at once may both store a digest.
    return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def encode_counts(rows: DataFrame, path: str) -> DataFrame:
    """``digest, n_tokens`` of ``digest, text`` rows."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = load_encoder(path)
        for frame in by_size(batches, BATCH_CHARS):
            yield pd.DataFrame({"digest": frame["digest"], "n_tokens": count(frame["text"].tolist())})

    return rows.select("digest", "text").mapInPandas(encode, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 512,
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``normalise`` may join texts that the tokenizer does not tell apart, such as
    letter case for a lower-casing vocabulary; by default only equal texts share
    a count. Null counts as the empty text. Misses are found on digests, then
    the text of one document per digest is fetched and encoded. Documents that
    repeat a row each keep their own row.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    plain = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long")).withColumn("text", normalise(F.col("text")))
    keyed = plain.withColumn("digest", F.unhex(F.sha2("text", 256)))
    missing = (keyed.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
               .join(read_cache(spark, cache, version), "digest", "left_anti"))
    found = keyed.select("doc_id", "text", F.col("digest").alias("text_digest")).join(
        missing.hint("shuffle_hash"),
        (F.col("digest") == F.col("text_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    encode_counts(found, tokenizer).select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    counted = keyed.select("doc_id", "n_bytes", "digest").join(read_cache(spark, cache, version), "digest")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
