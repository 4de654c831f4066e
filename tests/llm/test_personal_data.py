"""Personal data: patterns against slow matchers, and disguises mapped back to the source."""

import hashlib
import random
import re

from vitrine.llm.personal_data import KINDS, disguised, find_personal_data, identifiers, scan_personal_data
from vitrine.llm.spans import summary

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def slow(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.findall("[0-9]", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_slow_matchers():
    rng = random.Random(8)
    for chars in ("ab@.-_ ", "0123.  -", "+12 ().-", "45 -", "a1@.+ "):
        for _ in range(3000):
            text = "".join(rng.choices(chars, k=rng.randint(0, 40)))
            assert sorted(identifiers(text)) == sorted(slow(text)), text
    card = "see 4111 1111 1111 1111 now"
    assert identifiers(card) == slow(card) == [("card", 4, 23)]
    assert identifiers("9" * 100_000 + "a" * 100_000 + "@") == []


def test_disguises_keep_source_places():
    # The addresses and numbers are made up for the test.
    cases = {"é write jane.doe [at] mail (dot) example [dot] org today": ("email", "jane.doe [at] mail (dot) example [dot] org"),
             "or joe at mail dot example dot com, ok": ("email", "joe at mail dot example dot com"),
             "jоe@exаmple.com": ("email", "jоe@exаmple.com"), "ｊｏｅ＠ｍａｉｌ．ｃｏｍ": ("email", "ｊｏｅ＠ｍａｉｌ．ｃｏｍ"),
             "call plus one five five five zero one zero four four seven two!":
                 ("phone", "plus one five five five zero one zero four four seven two"),
             "ip 10[.]0[.]0[.]7 up": ("ip", "10[.]0[.]0[.]7")}
    for text, (kind, part) in cases.items():
        start = text.index(part)
        assert (kind, start, start + len(part)) in disguised(text), (text, disguised(text))
    for text in ("meet me at noon", "look at the dot on it", "one two three", "на почте", ""):
        assert disguised(text) == []


def test_written_dot_allows_any_ending():
    # The addresses are made up for the test.
    for ending in ("ch", "pl", "ca", "au", "jp", "br", "museum", "com"):
        for address in (f"joe at mail dot {ending}", f"joe at web.mail dot {ending}", f"joe at mail dot 4you dot {ending}"):
            assert disguised(f"or {address}, ok") == [("email", 3, 3 + len(address))], address
    for text in ("look at the dot in the middle", "arrive at every dot on the map", "meet at noon.then go"):
        assert disguised(text) == []


def test_spelled_digits_in_groups_and_beside_figures():
    # The numbers are made up for the test.
    card = "four one one one, one one one one, one one one one, one one one one"
    for kind, part in (("ip", "one nine two dot one six eight dot one dot seven"), ("card", card),
                       ("card", "4111 1111, one one one one 1111"), ("phone", "+1 four one five 555 0101 22"),
                       ("phone", "plus 1 four one five 555 0101"), ("card", "４１１１ １１１１ １１１１ １１１１")):
        for after in (" ok", ", one of them"):
            assert (kind, 4, 4 + len(part)) in disguised(f"see {part}{after}"), (part, after)
    for text in ("one, two, three, four, five, six, seven, eight, nine, ten", "version one dot two", "ſix fıve one, two"):
        assert disguised(text) == []
    phone = "+1 415 555 0101, one of us"
    assert find_personal_data([phone]) == [([("phone", 0, 15)], [])]


def test_whole_address_beside_its_plain_fragment():
    # The addresses are made up for the test, with Cyrillic letters in them.
    for text, plain in (("jane@mail.exаmple.com", ("email", 0, 12)), ("аlice@mail.com", ("email", 1, 14))):
        assert find_personal_data([text]) == [([plain], [("email", 0, len(text))])]
    assert find_personal_data(["é jane@mail.com, а"]) == [([("email", 2, 15)], [])]


def test_summary(spark):
    texts = [None, "", "a@b.co 10.0.0.1", "no one", "joe [at] b.co and c@d.ef", "x" * 200_000 + " +1 (459) 555-9246"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 spans")
    rows = summary(scan_personal_data(docs), KINDS).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        base = sorted(slow(text[-100:]) if text and len(text) < 1000 else slow(text or "") if not text else
                      [(k, s + 200_000, e + 200_000) for k, s, e in slow(text[200_000:])],
                      key=lambda x: (x[1], KINDS.index(x[0])))
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in base)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in KINDS] == [sum(x[0] == k for x in base) for k in KINDS]
    assert rows[4].spans == "email:0:13,email:18:24" and rows[2].spans == "email:0:6,ip:7:15"
