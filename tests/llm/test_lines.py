import random

from pyspark.sql import functions as F

from orderflow.llm.lines import _SKETCH, _possible, _sketches, without_repeated_lines

SCHEMA = "doc_id bigint, text string, n_chars bigint, line string"


def run(spark, texts):
    docs = spark.createDataFrame([(i, t, len(t or ""), "own") for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: r for r in without_repeated_lines(docs).collect()}


def test_exact_repeats_keep_the_first(spark):
    got = run(spark, ["one line\n\ntwo lines", "TWO lines!\nthree of them", "one line", "one line\none line\nnew", "", None, "--\n--"])
    assert {i: r.text for i, r in got.items()} == {
        0: "one line\n\ntwo lines", 1: "three of them", 3: "new", 4: "", 5: None, 6: "--\n--"}
    assert got[1].n_chars == 13 and got[0].line == "own"


def test_versions_of_a_line_form_one_group(spark):
    """Each version changes a few letters of one long line; unlike lines of the same length stay."""
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefghij", k=6))
    line = " ".join(word() for _ in range(150))
    versions = []
    for i in range(40):
        words = line.split()
        words[i * 3] = word()
        versions.append(" ".join(words))
    others = [" ".join(word() for _ in range(150)) for _ in range(20)]
    got = run(spark, [line] + versions + others)
    assert set(range(41, 61)) <= set(got)
    assert 0 in got and len(got) <= 20 + 1 + 4


def test_every_line_within_the_limit_is_found(spark):
    """A fifth of the words replaced, left out or added is enough to be alike; one more replaced word is not."""
    random.seed(5)
    common = [f"c{i}" for i in range(30)]
    word = lambda: random.choice(common) if random.random() < 0.5 else f"w{random.randrange(10 ** 9)}"
    texts, stay = [], set()
    for n in list(range(5, 61)) * 3:
        line = [word() for _ in range(n)]
        like, unlike = line[:], line[:]
        for i in random.sample(range(n), n // 5):
            like[i] = random.choice([f"new{i}", f"new{i}", None, f"{like[i]} new{i}"] if n % 5 > 3 else [f"new{i}"])
        for i in random.sample(range(n), n // 5 + 1):
            unlike[i] = f"other{i}"
        stay |= {len(texts), len(texts) + 2}
        texts += [" ".join(line), " ".join(w for w in like if w), " ".join(unlike)]
    alike = run(spark, [t for i, t in enumerate(texts) if i % 3 < 2])
    assert set(alike) == set(range(0, len(alike) * 2, 2)) and len(alike) == len(texts) // 3
    unlike = run(spark, [t for i, t in enumerate(texts) if i % 3 != 1])
    assert len(unlike) == len(stay)


def test_similarity_is_checked(spark):
    """Two orders of the same words have one SimHash, but are far apart in edits."""
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    got = run(spark, [" ".join(words), " ".join(reversed(words)), " ".join(words) + " x"])
    assert set(got) == {0, 1}


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 3, "")] * 2 + [(None, "a b", 3, ""), (None, "c d", 3, "")], SCHEMA)
    got = without_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "a b"), (0, "c d")]
    assert without_repeated_lines(docs.limit(0)).collect() == []


def test_very_long_lines(spark):
    long = "word " * 10_000
    got = run(spark, [long, long + "more", "\n".join(f"line {chr(97 + i % 26)}{i}" for i in range(0, 90_000, 300))])
    assert 0 in got and 1 not in got and len(got[2].text.split("\n")) == 300


def test_short_unlike_lines_stay(spark):
    texts = ["\n".join(f"item{i}" for i in range(20_000)), "\n".join(f"part number {i}" for i in range(20_000))]
    assert {i: r.text for i, r in run(spark, texts).items()} == dict(enumerate(texts))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_equals_brute_force(spark):
    """Short and long lines, some of them edited again and again; of each connected group the first stays."""
    random.seed(9)
    lines = [[f"w{min(int(random.paretovariate(0.5)), 3000)}" for _ in range(random.choice([1, 2, 3, 5, 8, 12, 30]))] for _ in range(90)]
    for _ in range(160):
        line = list(random.choice(lines))
        for _ in range(random.randrange(1, 2 + len(line) // 5)):
            at = random.randrange(len(line))
            line[at:at + random.randrange(2)] = random.choice([[], ["new"], ["old"]])
        lines.append(line or ["one"])
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if group[i] != group[j] and edits(a, b) <= max(len(a), len(b)) // 5:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert sorted(run(spark, [" ".join(line) for line in lines])) == sorted(set(group))


def possible(spark, texts, pairs):
    lines = spark.createDataFrame([(i, (i, 0), t) for i, t in enumerate(texts)], "line bigint, first struct<doc:bigint, pos:int>, words string")
    traits = _sketches(lines).select("line", F.struct("n", *_SKETCH).alias("traits"))
    return {tuple(r) for r in _possible(spark.createDataFrame(pairs, "a bigint, b bigint"), traits, 0.2).collect()}


def test_lines_of_repeated_words_are_told_apart_early(spark):
    texts = [" ".join(f"{kind}{i}" for i in range(6) for _ in range(16)) for kind in "abcd"]
    assert possible(spark, texts, [(i, j) for i in range(4) for j in range(i)]) == set()


def test_words_more_or_less_never_tell_like_lines_apart(spark):
    """Numbers of repeats around which the bits of a word are full or empty."""
    texts = [" ".join(["again"] * times + ["other"] * 3) for times in (50, 60, 63, 64, 65, 72, 100, 120, 127, 128, 129, 140)]
    pairs = [(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts[:i]) if len(a.split()) - len(b.split()) <= len(a.split()) // 5]
    assert possible(spark, texts, pairs) == set(pairs)
