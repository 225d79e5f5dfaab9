"""Secret scan: keyword prefilter, regular expressions near the hits, checksums.

An Aho-Corasick automaton finds the words that every credential pattern starts
with.  The patterns are tried only there, anchored to the hit.  Tokens that
carry a checksum count only if it holds.
"""

import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardflow.llm.executors import serve_package
from shardflow.llm.words import slices

#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "checksum")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Code-hosting and package-registry tokens: a prefix, 30 characters and the CRC-32 of these in six base-62 digits.
CHECKSUM = re.compile(r"(?:ghp|gho|ghu|ghs|ghr|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
HEX_LENGTH = 24
_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase
_LOWER = {c: c + 32 for c in range(65, 91)}
_HEX_CLASS = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def _automaton() -> ahocorasick.Automaton:
    keywords = ahocorasick.Automaton()
    for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        keywords.add_word(word, ("assign", len(word)))
    keywords.add_word("akia", ("access", 4))
    for prefix in ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"):
        keywords.add_word(prefix, ("checksum", 4))
    keywords.make_automaton()
    return keywords


_keywords = _automaton()


def checksum_holds(body: str, checksum: str) -> bool:
    """Whether ``checksum`` is the CRC-32 of ``body`` in six base-62 digits."""
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = _DIGITS[digit] + digits
    return digits == checksum


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in code points, by start and kind; matches of one kind don't overlap."""
    found, reached = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _keywords.iter(text.translate(_LOWER) if not text.isascii() else text.lower()):
        start = last + 1 - length
        if start < reached[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checksum": CHECKSUM}[kind].match(text, start)
        if match is None:
            continue
        reached[kind] = match.end()
        if kind == "assign" and len(match[1]) < 6 or kind == "access" and len(match[0]) < 20:
            continue
        if kind != "checksum" or checksum_holds(match[1], match[2]):
            found.append((kind, start, match.end()))
    # A long run of hexadecimal digits has no keyword but its own class.
    classes = text.encode("latin-1", "replace").translate(_HEX_CLASS)
    at = classes.find(b"0" * HEX_LENGTH)
    while at >= 0:
        end = HEX.match(text, at).end()
        found.append(("hex", at, end))
        at = classes.find(b"0" * HEX_LENGTH, end)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``secrets``, an array of kind, start and end in the whole ``text``.

    Kinds: ``assign`` (a value of six or more characters given to a password,
    secret, token or key), ``access`` (access key ids), ``hex`` (24 or more
    hexadecimal digits) and ``checksum`` (tokens whose own checksum holds).
    Positions count code points, the end is exclusive; null texts have none.
    """
    serve_package(docs.sparkSession)
    docs = docs.drop("secrets")
    names = docs.columns
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t or "")] for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, span)], [*names, "secrets"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(rows, ", ".join([*kinds, "secrets array<struct<kind:string,start:long,end:long>>"]))


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Number of secrets by kind in every document, with their positions."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "checksum")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
