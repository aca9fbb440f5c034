import random

from ledgerline.llm.runs import delete_repeated_lines


def brute(docs, min_words):
    """Delete every run of lines, however many, with enough words that starts earlier, too."""
    lines, out = {}, {}
    for i in docs:
        lines[i] = [(k, " ".join(x.split())) for k, x in enumerate((docs[i] or "").split("\n")) if x.split()]
    first = {}
    gone = {i: set() for i in docs}
    for length in range(1, max(map(len, lines.values())) + 1):
        for i in sorted(docs):
            for k in range(len(lines[i]) - length + 1):
                run = lines[i][k : k + length]
                key = tuple(x for _, x in run)
                if key in first:
                    if sum(len(x.split()) for x in key) >= min_words:
                        gone[i] |= set(range(run[0][0], run[-1][0] + 1))
                else:
                    first[key] = (i, k)
    for i, text in docs.items():
        out[i] = text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[i])
    return out


def test_later_copies_go_and_the_first_stays(documents):
    rng = random.Random(1)
    parts = ["a b c", "d", "", " a  b c ", "é f g h i j", "k l", "m n o p"]
    docs = {i: "\n".join(rng.choice(parts) for _ in range(rng.randrange(12))) for i in range(30)}
    docs |= {50: None, 51: "", 52: "\n\n", 53: docs[3], 54: "z " * 30000, 55: "z " * 30000}
    table = documents(docs)
    got = delete_repeated_lines(table, 5)
    assert got.columns == table.columns
    assert {r.doc_id: r.text for r in got.collect()} == brute(docs, 5)


def test_odd_rows(documents):
    same = "one two three four five six seven eight nine"
    rows = [(None, same), (1, same), (1, same), (2, same), (2, "other " + same), (3, None)]
    got = sorted((r.doc_id or 0, r.text or "") for r in delete_repeated_lines(documents(rows)).collect())
    assert got == [(0, same), (1, same), (1, same), (2, ""), (2, "other " + same), (3, "")]
    assert delete_repeated_lines(documents([])).count() == 0


def test_three_short_lines_that_have_enough_words_together(documents):
    run = "one two three four\nfive six\nseven eight nine"
    docs = {1: "first\n" + run + "\nend", 2: run, 3: "other\n" + run + "\nlast", 4: "five six\nseven eight nine"}
    got = {r.doc_id: r.text for r in delete_repeated_lines(documents(docs)).collect()}
    assert got == {1: docs[1], 2: "", 3: "other\nlast", 4: docs[4]}


def test_many_ranges_in_one_text(documents):
    same = [f"line {i} of those that both texts have" for i in range(20000)]
    own = [f"own {i}" for i in range(20000)]
    docs = {1: "\n".join(same[::-1]), 2: "\n".join(x for pair in zip(same, own) for x in pair)}
    got = {r.doc_id: r.text for r in delete_repeated_lines(documents(docs)).collect()}
    assert got == {1: docs[1], 2: "\n".join(own)}
