"""Replace personal data by keyed surrogates of the same type, format, script and gender.

A surrogate is the next value in a secret order of all values of its form. The order is a keyed
permutation, so one value has the same surrogate in every document and run, two values never share
one, no value is its own, and none of it needs a table of what was seen.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

#: Characters that replace each other: digits, and vowels and consonants by script and case.
CLASSES = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщъьё",
    "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩЪЬЁ",
)
CLASS_OF = {c: s for s in CLASSES for c in s}

#: Given names by script and gender; a name is replaced by another of its row.
GIVEN_NAMES = (
    ("Alice", "Anna", "Clara", "Emma", "Eva", "Julia", "Laura", "Lucia", "Maria", "Marie", "Mary", "Olivia", "Sarah", "Sofia"),
    ("Carlos", "Daniel", "David", "Hans", "James", "Jean", "John", "Jose", "Lucas", "Martin", "Michael", "Paul", "Peter", "Thomas"),
    ("Анна", "Екатерина", "Елена", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"),
    ("Александр", "Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"),
)
ROW_OF = {name: row for row in GIVEN_NAMES for name in row}

#: Also takes words that are no address, without group 1, so that a long one is read once.
EMAIL = re.compile(r"[\w.+-]+(@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})?")
PHONE = re.compile(r"(\+\d{1,3})([ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\w)")
ADDRESS = re.compile(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)")
CARD = re.compile(r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)")
SOCIAL = re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")
NAME = re.compile(r"(?<!\w)([A-ZА-Я][a-zа-я]+)(?= ([A-ZА-Я][a-zа-яё]+)(?!\w))")

ENTITIES = ArrayType(StructType([StructField(c, StringType()) for c in ("kind", "code", "surrogate")]))


class KeyedOrder:
    """A secret order of the numbers below any size, made of Feistel rounds."""

    ROUNDS = 6
    #: Longer texts are replaced piece by piece, since the cost of a piece grows with its square.
    PIECE = 1000

    def __init__(self, key: bytes) -> None:
        self.key = key

    def _round(self, k: int, half: int, size: int, bits: int) -> int:
        said = f"{k}:{size}:{half}".encode()
        width = bits // 8 + 1
        return int.from_bytes(hashlib.shake_256(self.key + said).digest(width), "big") & ((1 << bits) - 1)

    def _walk(self, x: int, size: int, rounds: range) -> int:
        """Permute within the next power of four until the number is below `size` again."""
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:
            left, right = x >> bits, x & ((1 << bits) - 1)
            for k in rounds:
                if rounds.step > 0:
                    left, right = right, left ^ self._round(k, right, size, bits)
                else:
                    left, right = right ^ self._round(k, left, size, bits), left
            x = left << bits | right
            if x < size:
                return x

    def next(self, x: int, size: int) -> int:
        """The number after x in the secret order; the last is followed by the first."""
        place = self._walk(x, size, range(self.ROUNDS))
        return self._walk((place + 1) % size, size, range(self.ROUNDS - 1, -1, -1))

    def text(self, value: str) -> str:
        """The next text of the same form: each character stays in its class, others stay as they are."""
        if len(value) > self.PIECE:
            return "".join(self.text(value[k : k + self.PIECE]) for k in range(0, len(value), self.PIECE))
        x, size = 0, 1
        for c in value:
            if c in CLASS_OF:
                x, size = x * len(CLASS_OF[c]) + CLASS_OF[c].index(c), size * len(CLASS_OF[c])
        if size == 1:
            return value
        x, out = self.next(x, size), []
        for c in reversed(value):
            if c in CLASS_OF:
                x, rest = divmod(x, len(CLASS_OF[c]))
                c = CLASS_OF[c][rest]
            out.append(c)
        return "".join(reversed(out))


@lru_cache(maxsize=1 << 16)
def surrogate(key: bytes, kind: str, value: str) -> str:
    """The surrogate of one value; the kinds have secret orders of their own."""
    order = KeyedOrder(hashlib.blake2b(kind.encode(), key=key).digest())
    if kind == "email":
        return order.text(value) + ".example"  # a top-level domain that nobody can own
    if kind == "phone":
        country, number = PHONE.fullmatch(value).groups()
        return country + order.text(number)
    if kind == "address":
        parts = [int(p) for p in value.split(".")]
        x = order.next(int.from_bytes(bytes(parts), "big"), 1 << 32)
        return ".".join(map(str, x.to_bytes(4, "big")))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        changed = order.text(digits[:-1])
        check = (int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(changed)) % 10
        filled = iter(f"{changed}{check}")
        return re.sub(r"\d", lambda _: next(filled), value)
    if kind == "name":
        given, family = value.split(" ")
        row = ROW_OF[given]
        return f"{row[order.next(row.index(given), len(row))]} {order.text(family)}"
    return order.text(value)


def _check_digit(digits: str) -> int:
    """The Luhn digit that completes a card number."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def find_personal(text: str) -> list[tuple[int, int, str]]:
    """Personal data of a text as (start, end, kind), in order and without overlaps; the first kind wins."""
    found: list[tuple[int, int, str]] = []
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAIL.finditer(text) if m[1]]
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text)]
    found += [(*m.span(), "address") for m in ADDRESS.finditer(text) if max(map(int, m[0].split("."))) < 256]
    found += [(*m.span(), "card") for m in CARD.finditer(text)]
    found += [(*m.span(), "social") for m in SOCIAL.finditer(text)]
    found += [(m.start(1), m.end(2), "name") for m in NAME.finditer(text) if m[1] in ROW_OF]
    kept: list[tuple[int, int, str]] = []
    for span in sorted(found, key=lambda x: x[0]):
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
    return kept


def replace_personal(docs: DataFrame, key: bytes) -> DataFrame:
    """`docs` with personal data in `text` replaced, and `entities`, what was replaced, in order.

    Found are email and network addresses, phone, card and social security numbers, and known given
    names with a family name. An entity has its kind, its surrogate, and a keyed code of the
    original, which tells equal originals without showing them. Whoever has `key` can reverse the
    surrogates, so it has to stay secret. Null texts stay null and have no entities. Other columns
    pass through; one named `entities` is replaced.
    """
    kept = docs.drop("entities")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(c, pa.string()) for c in ("kind", "code", "surrogate")]))
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, entities = [], []
            for text in batch.column(at).to_pylist():
                parts, end, own = [], 0, []
                for a, b, what in find_personal(text or ""):
                    new = surrogate(key, what, text[a:b])
                    parts += [text[end:a], new]
                    code = hashlib.blake2b(text[a:b].encode(), key=key, digest_size=16).hexdigest()
                    own.append({"kind": what, "code": code, "surrogate": new})
                    end = b
                texts.append("".join([*parts, text[end:]]) if parts else text)
                entities.append(own)
            columns = [*batch.columns, pa.array(entities, kind)]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "entities"])

    return kept.mapInArrow(replace, StructType([*kept.schema.fields, StructField("entities", ENTITIES)]))


def surrogate_collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for several originals, and originals with several surrogates.

    The check of distinctness and coreference over all documents of `replace_personal`: it returns
    no rows as long as every document was treated with one key."""
    pairs = replaced.select(F.explode("entities").alias("e")).select("e.*").distinct()
    shared = pairs.groupBy("kind", F.col("surrogate").alias("value")).agg(F.count("code").alias("others"))
    split = pairs.groupBy("kind", F.col("code").alias("value")).agg(F.count("surrogate").alias("others"))
    return shared.union(split).where("others > 1")
