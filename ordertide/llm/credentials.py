"""Finding credentials in documents, judged by who else has them.

Three patterns find credentials by their form: assignments to a key such as
``password``, cloud access keys, and long hexadecimal strings.  A fourth
finds bare tokens, which are often harmless, so the corpus decides: every
candidate value is counted by distinct repositories and owners.  A value that
several owners share, or that fills many repositories even of one owner, is a
copied example; any other that looks random is taken for live, and only then
is a bare token reported.

Values travel as hashes.  Ownership is counted in a partial aggregate before
the shuffle, so an example on a third of all documents stays cheap.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_corpus
from ordertide.session import checkpoint_root

KINDS = ("assign", "access", "hex", "bare")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
BARE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
DIGIT = re.compile(r"[0-9]")

#: A value that at least this many owners share is an example that got copied.
EXAMPLE_OWNERS = 3

#: So is one in at least this many repositories, whoever owns them: a key in use
#: gets into a few at most.
EXAMPLE_REPOSITORIES = 10

_FOUND = "array<struct<start:long,kind_no:int,end:long,value:string,random:boolean>>"


def looks_random(value: str) -> bool:
    """Mixed characters at 3 bits each or more, as generated keys have."""
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return False
    n = len(value)
    return -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= 3.0


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Spans of one text as (start, kind number, end, value), sorted; offsets in code points."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    if DIGIT.search(text):
        known = sorted((a, b) for a, _, b, _ in found)
        starts, reach = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]
        # Of the spans that start before a token's end, the one reaching farthest tells whether any overlaps it.
        found += [(m.start(), 3, m.end(), m[0]) for m in BARE.finditer(text)
                  if reach[bisect_left(starts, m.end())] <= m.start() and looks_random(m[0])]
    return sorted(found)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [[{"start": a, "kind_no": k, "end": b, "random": looks_random(v),
                   "value": hashlib.sha256(v.encode()).hexdigest()[:32]} for a, k, b, v in find_candidates(t or "")]
                 for t in rows.text]
        yield pd.DataFrame({"doc_id": rows.doc_id, "repository": rows.repository, "owner": rows.owner, "found": found})


def find_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Credential spans of every document, with their standing in the corpus.

    Returns one row per input row: ``doc_id``; ``n_assign``, ``n_access`` and
    ``n_hex``; ``base``, the spans of these three kinds, and ``spans``, with
    live-looking bare tokens, both arrays of ``start, kind, end`` in order;
    ``n_examples``, values of at least ``EXAMPLE_OWNERS`` owners or
    ``EXAMPLE_REPOSITORIES`` repositories; ``n_live``, other values that look
    random.  A NULL text has no spans; a NULL owner counts as one more owner.
    Rows repeating an id share the counts of that id.
    """
    checkpoint_root(documents.sparkSession)
    source = documents.select("doc_id", F.col(repository).cast("string").alias("repository"),
                              F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), "text")
    # Scanned once: what is kept is the spans, a small part of the texts.
    scanned = source.mapInPandas(
        _scan, f"doc_id long, repository string, owner string, found {_FOUND}").checkpoint()
    each = scanned.select("doc_id", "repository", "owner", F.explode("found").alias("one")).select(
        "doc_id", "repository", "owner", "one.*")
    standing = each.groupBy("value").agg(F.countDistinct("owner").alias("owners"),
                                         F.countDistinct("repository").alias("repositories"))
    example = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    judged = (each.join(standing.select("value", example.alias("example")), "value")
              .withColumn("live", F.col("random") & ~F.col("example"))
              .groupBy("doc_id")
              .agg(F.collect_set(F.when(F.col("live") & (F.col("kind_no") == 3),
                                        F.struct("start", "kind_no", "end"))).alias("added"),
                   F.countDistinct(F.when(F.col("live"), F.col("value"))).alias("n_live"),
                   F.countDistinct(F.when(F.col("example"), F.col("value"))).alias("n_examples")))
    kind = F.array(*[F.lit(k) for k in KINDS])

    def named(spans):
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.element_at(kind, s["kind_no"] + 1).alias("kind"), s["end"].alias("end")))

    base = F.transform(F.filter("found", lambda s: s["kind_no"] < 3), lambda s: F.struct(
        s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end")))

    def count_of(kind_no: int):
        # The function takes the span only: a second parameter would get its place in the array.
        return F.size(F.filter("found", lambda s: s["kind_no"] == kind_no)).cast("long").alias(f"n_{KINDS[kind_no]}")

    return (scanned.select("doc_id", *map(count_of, range(3)), base.alias("base")).join(judged, "doc_id", "left")
            .select("doc_id", "n_assign", "n_access", "n_hex", named(F.col("base")).alias("base"),
                    named(F.array_sort(F.concat("base", F.coalesce("added", F.array())))).alias("spans"),
                    F.coalesce("n_live", F.lit(0)).alias("n_live"),
                    F.coalesce("n_examples", F.lit(0)).alias("n_examples")))


def secrets_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, with their spans written as ``kind:start:end``.

    A document counts as one repository of its source, which is the owner.
    """
    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(written("base"), 256).alias("base_sha256"),
        written("spans").alias("spans"), "n_live", "n_examples")
