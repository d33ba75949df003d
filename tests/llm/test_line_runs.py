import random

from tripmart.llm.line_runs import remove_repeated_lines


def brute_force(docs, least):
    """Lines of each document covered by a run of enough words that also starts earlier."""
    texts = {doc: text.split("\n") for doc, text in docs}
    gone = {doc: set() for doc in texts}
    for doc, lines in texts.items():
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = lines[start:end]
                if sum(len(x.split()) for x in run) >= least and any(
                    texts[d][s : s + len(run)] == run
                    for d in texts
                    for s in range(len(texts[d]))
                    if (d, s) < (doc, start)
                ):
                    gone[doc] |= set(range(start, end))
    return {doc: "\n".join(x for i, x in enumerate(lines) if i not in gone[doc]) for doc, lines in texts.items()}


def test_runs_match_brute_force(spark):
    rng = random.Random(2)
    pool = ["a", "b c", "", "d e f g", "h i j k l m n o", "p"]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 9)))) for i in range(30)]
    docs += [(90, "\n".join(["q r"] * 20)), (91, "\n".join(["s"] * 3 + ["q r"] * 11))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_lines(df, 7).collect()}
    assert {d: r.text for d, r in got.items()} == brute_force(docs, 7)
    assert all(r.n_lines - r.n_removed == (len(r.text.split("\n")) if r.n_removed < r.n_lines else 0) for r in got.values())
    assert got[90].n_runs == 1


def test_odd_rows(spark):
    long = "one two three four five six seven eight"
    rows = [(2, f"own\n{long}", 7), (2, f"own\n{long}", 7), (1, long, None), (3, None, 1), (4, "", 1), (None, "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    got = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_removed, r.n_runs) for r in remove_repeated_lines(df, 5).collect())
    assert got == [(0, "x", 1, 0, 0), (1, long, 1, 0, 0), (2, "own", 2, 1, 1), (2, "own", 2, 1, 1), (3, None, 0, 0, 0), (4, "", 1, 0, 0)]
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_short_line_between_unique_lines(spark):
    docs = [(i, f"opening words of text {i}\nsign up for our newsletter\nmiddle words of text {i}\n}}\nclosing words of text {i}") for i in range(40)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: text if i == 0 else text.replace("sign up for our newsletter\n", "") for i, text in docs}
