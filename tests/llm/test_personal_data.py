"""Personal data: certain spans against plain patterns, further ones by example."""

import random
import re

from locusframe.llm.personal_data import all_spans, certain_spans, find_personal_data, masked, passes_luhn


def plain(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def test_certain_spans_match_plain_patterns():
    chance = random.Random(7)
    for _ in range(20_000):  # random text, made up for the test
        text = "".join(chance.choices("a.@1 -+2(5)%4b\n", k=chance.randrange(70)))
        assert certain_spans(text) == plain(text), text


def test_checks_and_nearby_words():
    # All numbers are made up for the test or are published examples.
    kinds = lambda text: [kind for kind, *_ in all_spans(text)[1]]
    assert kinds("card 4111 1111 1111 1111") == ["card"] and kinds("card 4111 1111 1111 1112") == []
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32") == ["iban"] and kinds("IBAN GB83 WEST 1234 5698 7654 32") == []
    for after in (" OK", " OK AND MORE", " GB82 WEST 1234 5698 7654 32 X", ""):
        text = "IBAN DE89370400440532013000" + after
        assert masked(text, all_spans(text)[1]) == "IBAN [IBAN]" + after.replace("GB82 WEST 1234 5698 7654 32", "[IBAN]")
    assert kinds("AB12 DE89 3704 0044 0532 0130 00") == ["iban"]
    assert kinds("call 555-123-4567 now") == ["phone"] and kinds("order 555-123-4567 now") == []
    assert masked("mail a@b.c now", all_spans("mail a@b.c now")[1]) == "mail [EMAIL] now"


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1.1" * 100_000, "a@" * 100_000, "+1 " * 100_000, "AB12 " * 60_000):
        all_spans(text)


def test_rows_stay_as_they_are(spark):
    rows = [(None, None, "x"), (1, "", "x"), (2, "a@b.c", None), (2, "a@b.c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = find_personal_data(docs)
    assert sorted(map(str, (tuple(r.row) for r in got.collect()))) == sorted(map(str, rows))
    assert sorted(str(r.masked) for r in got.collect()) == ["", "None", "[EMAIL]", "[EMAIL]"]
    assert find_personal_data(docs.limit(0)).count() == 0
