import hashlib
import random
import re
import time

from ordertide.llm import credentials


def test_repositories_and_owners_both_decide(spark):
    """The tokens below are made up for this test."""
    copied, shared = "Ab1Cd2Ef3Gh4Ij5Kl6Mn7", "Zx9kQ2mW7pLr4TvB8nYc1"
    rows = [(i, f"see {copied}", "one") for i in range(credentials.EXAMPLE_REPOSITORIES)]
    rows += [(100, f"key {shared}", "one"), (101, f"key {shared}", "two")]
    found = {r.doc_id: r for r in credentials.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (found[0].spans, found[0].n_live, found[0].n_examples) == ([], 0, 1), "many repositories of one owner"
    assert [tuple(s) for s in found[100].spans] == [(4, "bare", 25)], "a few repositories of two owners"
    assert (found[101].n_live, found[101].n_examples) == (1, 0)


def plain_spans(text):
    """The three kinds found by form, one pattern at a time."""
    found = []
    key = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for kind, pattern, shortest in (("assign", key, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 20),
                                    ("hex", re.compile("[0-9a-f]+"), 24)):
        found += [(m.start(), ("assign", "access", "hex").index(kind), m.end(), kind) for m in pattern.finditer(text)
                  if len(m[m.re.groups]) >= shortest]
    return [(a, kind, b) for a, _, b, kind in sorted(found)]


def test_spans_found_by_form_equal_plain_patterns(spark):
    """Made-up texts that put keys, signs and hashes next to each other."""
    draw = random.Random(5)
    parts = ["password", "PASSWD", "api_key", "Apikey", "token", '"', "'", " ", "  ", ":", "=", " = ", "short", "\n", "é",
             "abcdef0123456789" * 2, "0f" * 12, "0F" * 12, "AKIA", "AKIA" + "Z9" * 9, "Ab1Cd2Ef3Gh4Ij5Kl6Mn7", "x", ",", "/"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 30))) for _ in range(400)] + [None, ""]
    rows = spark.createDataFrame([(i, t, "one") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for r in credentials.find_secrets(rows).collect():
        assert [tuple(s) for s in r.base] == plain_spans(texts[r.doc_id] or "")
        assert set(r.base) <= set(r.spans)


def test_each_kind_is_counted_wherever_its_spans_stand(spark):
    """Made-up keys: the kinds stand in another order than the one they are listed in, or alone."""
    access, digest = "AKIA" + "Z9" * 9, "0f" * 12
    texts = [digest, access, f"{digest} {access}", f"{digest} {digest} password=abcdefgh", None]
    rows = spark.createDataFrame([(i, t, "one") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    counts = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in credentials.find_secrets(rows).collect()}
    assert counts == {0: (0, 0, 1), 1: (0, 1, 0), 2: (0, 1, 1), 3: (1, 0, 2), 4: (0, 0, 0)}


def test_long_lists_of_hashes_take_linear_time():
    def seconds(lines):
        text = "\n".join(f"{hashlib.md5(str(i).encode()).hexdigest()}  Ab1Cd2Ef3Gh4Ij5Kl6Mn{i}" for i in range(lines))
        start = time.perf_counter()
        assert len(credentials.find_candidates(text)) == 2 * lines
        return time.perf_counter() - start

    seconds(1000)
    assert min(seconds(32_000) for _ in range(3)) < 8 * min(seconds(8_000) for _ in range(3))
