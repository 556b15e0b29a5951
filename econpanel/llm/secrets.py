"""Secret scans: credential patterns, and random strings exposed by how badly a tokenizer packs them.

A byte-pair vocabulary packs words, names and paths into few tokens, while a random string breaks up
into many short ones. A run of key characters with few characters per token is therefore random.
Digests and identifiers are random too, but no secrets, and are recognised by their form.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: The kinds of finding, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
#: Every match of ASSIGN holds one of these, so other texts need no search for it.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Lengths in hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Below this many characters per token a run counts as random.
MAX_CHARS_PER_TOKEN = 2.0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding(
        "scan", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def is_digest_or_identifier(run: str) -> bool:
    """Whether a run has the form of a known digest, a UUID, a number, an alphabet, or a name or path of
    words joined by signs. Letters alone may be a key as well as a word."""
    if UUID.fullmatch(run) or len(run) in DIGEST_LENGTHS and re.fullmatch("[0-9a-f]+|[0-9A-F]+", run):
        return True
    if run.isalpha():
        return run.lower() in 2 * ascii_lowercase
    return not (re.search("[0-9]", run) and re.search("[A-Za-z]", run))


def is_random(run: str, n_tokens: Callable[[str], int], max_ratio: float) -> bool:
    """Whether a run has fewer than `max_ratio` characters per token. Vocabularies hold few words in
    capitals, so a run of capitals is measured in small letters."""
    return len(run) < max_ratio * n_tokens(run.lower() if run.isalpha() and run.isupper() else run)


def find_secrets(text: str, n_tokens: Callable[[str], int], max_ratio: float) -> list[tuple[str, int, int]]:
    """The findings of a text as (kind, start, end) in code points, by start and then by kind."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(found)
    for m in RUN.finditer(text):
        start, end = m.span()
        if is_digest_or_identifier(m[0]) or any(a < end and start < b for _, a, b in known):
            continue
        if is_random(m[0], n_tokens, max_ratio):
            found.append(("random", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(
    docs: DataFrame,
    vocabulary: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """`docs` with a column `secrets`: the findings in `text` as an array of (kind, start, end).

    Offsets count code points, and ends are exclusive. `vocabulary` is a tiktoken rank file, by
    default the byte-level one in the folder that TOKENIZER_DIR names; it is read once, here. Null
    and empty texts have no findings. Other columns pass through; one named `secrets` is replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(Path(path).read_bytes())
    kept = docs.drop("secrets")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)

        def n_tokens(run: str) -> int:
            return len(encoding.encode_ordinary(run))

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(t.as_py() or "", n_tokens, max_chars_per_token)]
                for t in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"]
            )

    return kept.mapInArrow(scan, StructType([*kept.schema.fields, StructField("secrets", SPANS)]))


def mask_secrets(scanned: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Scanned documents with every finding in `text` replaced by `mask`, without `secrets`.

    Overlapping findings are masked as one. Texts without findings stay as they are, null included.
    """
    ordered = F.sort_array(F.transform("secrets", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))))

    def cut(state, span):
        kept = F.substring(F.col("text"), state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        return F.struct(
            F.when(span.start >= state.at, F.concat(state.text, kept, F.lit(mask)))
            .otherwise(state.text)
            .alias("text"),
            F.greatest(state.at, span.end).cast("int").alias("at"),
        )

    spans = F.transform(ordered, lambda s: F.struct(s.start.cast("int").alias("start"), s.end.cast("int").alias("end")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = F.substring(F.col("text"), F.col("_cut").at + 1, F.lit(2**31 - 1))
    masked = F.when(F.size("secrets") > 0, F.concat(F.col("_cut").text, rest)).otherwise(F.col("text"))
    return (
        scanned.withColumn("_cut", F.aggregate(spans, start, cut))
        .withColumn("text", masked)
        .drop("_cut", "secrets")
    )


def secret_spans(docs: DataFrame) -> DataFrame:
    """The findings of every document as counts, as text and as a digest of the pattern matches.

    Columns: doc_id; n_assign, n_access, n_hex, n_random; `spans`, each finding as kind:start:end,
    joined by commas; base_sha256, the SHA-256 of the same list without random strings.
    """
    scanned = scan_secrets(docs.select("doc_id", "text")).drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("secrets", lambda s: s.kind != "random")
    return scanned.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(patterns).cast("binary"), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
