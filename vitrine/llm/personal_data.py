"""Personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Fixed patterns find plain identifiers. Disguised ones are found in a normalised
copy of the text: look-alike letters, spelled digits and written-out ``at`` and
``dot`` are rewritten, while a table keeps where each piece came from. Findings in
the copy are mapped back to the characters of the source.
"""

from __future__ import annotations

import bisect
import re

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.spans import Span, add_findings, summary

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")

#: Cyrillic and Greek letters, and the Latin letters they look like.
LOOK_ALIKES = dict(zip("аеорсухіѕјһԁԛԝАВЕКМНОРСТУХІЅЈοαινρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxisjhdqwABEKMHOPCTYXISJoaivpuABEZHIKMNOPTYX"))
#: Full-width forms of the printable ASCII characters.
FULL_WIDTH = {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
LETTERS = LOOK_ALIKES | FULL_WIDTH
DIGITS = dict(zero="0", oh="0", one="1", two="2", three="3", four="4", five="5", six="6", seven="7", eight="8", nine="9")
#: Endings that tell an address in plain words (``joe at mail.com``) from prose. With a written-out ``dot``
#: any ending will do, unless the name is one of ``PROSE`` (``look at the dot on it``).
ENDINGS = "com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es|it|nl"
PROSE = "the|a|an|this|that|each|every|any|some|no|my|your|his|her|its|our|their"

_DIGIT = rf"(?a:{'|'.join(DIGITS)})"
_FIGURE = "[0-9\uff10-\uff19]"
_COMMA = r"\x20?,\x20?"
#: Private characters that stand where a comma or a figure parts spelled digits, ``EDGE`` next to an end of the run.
EDGE, INNER = "\ue000", "\ue001"
_OPEN, _CLOSE = r"\x20?[\[({<]\x20?", r"\x20?[\])}>]\x20?"
DISGUISE = re.compile(
    rf"(?i:(?P<at>{_OPEN}(?:at|@){_CLOSE}|(?<=[a-z0-9])\x20at\x20"
    rf"(?=[a-z0-9-]+(?:(?:\x20dot\x20|\.)[a-z0-9-]+)*?(?:\x20dot\x20|\.)(?:{ENDINGS})\b"
    rf"|(?!(?:{PROSE})\x20)[a-z0-9-]+(?:\.[a-z0-9-]+)*\x20dot\x20(?:[a-z0-9-]+(?:\x20dot\x20|\.))*?[a-z]{{2,}}\b))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.){_CLOSE}|(?<=[a-z0-9])\x20dot\x20(?=[a-z0-9]))"
    rf"|(?P<digits>(?:(?<={_FIGURE})(?:{_COMMA}|[\x20-]))?\b(?:(?a:plus)[\x20-])?{_DIGIT}\b(?:(?:{_COMMA}|[\x20-]){_DIGIT}\b)*+"
    rf"(?:(?:{_COMMA}|[\x20-])(?={_FIGURE}))?|\b(?a:plus)[\x20-](?={_FIGURE})))"
    rf"|(?P<letter>[{re.escape(''.join(LETTERS))}])")
LETTER = re.compile(f"[{re.escape(''.join(LETTERS))}]")
WRITTEN = re.compile(rf"[\[({{<]\x20?(?:at|dot|@|\.)\x20?[\])}}>]|\x20dot\x20|\x20at\x20[a-z0-9.-]+\.[a-z]"
                     rf"|\b{_DIGIT}[\x20,.()-]++(?:{_DIGIT}\b|[0-9])|(?:[0-9][\x20,.()-]++|\+){_DIGIT}\b|\bplus[\x20-][0-9]")


def may_hide(text: str) -> bool:
    """Whether the text holds any disguise at all."""
    return not text.isascii() and bool(LETTER.search(text)) or bool(WRITTEN.search(text.lower()))


def emails(text: str) -> list[tuple[int, int]]:
    """``[A-Za-z0-9._%+-]+@`` and a domain with a dot; found from each ``@``, in linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def is_card(number: str) -> bool:
    """12 to 19 digits with a correct Luhn check digit."""
    digits = [int(c) for c in number if c.isdigit()] if len(number) < 40 else []
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind; those that fail their check are dropped."""
    found = [("email", *x) for x in emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 12 and is_card(m[0])]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and the places where its pieces start in it and in the source.

    Spelled digits are joined, with ``EDGE`` or ``INNER`` where a comma or a figure parts them. Replaced
    pieces stand on their own; between them characters correspond one to one. The lists end with both lengths.
    """
    parts, here, there, size, at = [], [], [], 0, 0

    def add(piece: str, source: int) -> None:
        nonlocal size
        if piece:
            parts.append(piece)
            here.append(size)
            there.append(source)
            size += len(piece)

    for match in DISGUISE.finditer(text):
        add(text[at:match.start()], at)
        if match["digits"]:
            words = list(re.finditer("[A-Za-z]+|[^A-Za-z]+", match[0]))
            for i, word in enumerate(words):
                piece, source = word[0].lower(), match.start() + word.start()
                if piece.isalpha():
                    add("+" if piece == "plus" else DIGITS[piece], source)
                elif "," in piece and len(words) == 2:
                    add(",", source)
                elif "," in piece or i in (0, len(words) - 1) and words[i - 1][0].lower() != "plus":
                    add(EDGE if i < 2 or i > len(words) - 3 else INNER, source)
        else:
            add("@" if match["at"] else "." if match["dot"] else LETTERS[match[0]], match.start())
        at = match.end()
    add(text[at:], at)
    return "".join(parts), [*here, size], [*there, len(text)]


def disguised(text: str) -> list[Span]:
    """Identifiers that show only once disguises are removed, as spans of the source.

    Where commas or figures stand next to spelled digits, a number may go on (``four one one one, one one``)
    or end (``and one one, one of them``). So such texts are read joined, parted at the ends, and parted everywhere.
    """
    if not may_hide(text):
        return []
    plain, here, there = normalise(text)
    copies = dict.fromkeys(plain.replace(EDGE, a).replace(INNER, b) for a, b in ((" ", " "), (",", " "), (",", ",")))
    return list(dict.fromkeys(x for copy in copies for x in source_spans(text, copy, here, there)))


def source_spans(text: str, plain: str, here: list[int], there: list[int]) -> list[Span]:
    """The identifiers of a normalised copy, as spans of the source."""

    def source(place: int) -> int:
        piece = bisect.bisect_right(here, place) - 1
        return there[piece] + place - here[piece]

    def source_end(place: int) -> int:
        piece = bisect.bisect_left(here, place) - 1
        whole = place == here[piece + 1] and here[piece + 1] - here[piece] == 1
        if not whole:
            return there[piece] + place - here[piece]
        word = re.compile("[A-Za-z]+|.", re.DOTALL).match(text, there[piece])
        return min(word.end() if plain[here[piece]].isdigit() else there[piece] + 1, there[piece + 1])

    return [(kind, source(start), source_end(end)) for kind, start, end in identifiers(plain)]


def not_inside(more: list[Span], base: list[Span]) -> list[Span]:
    """The spans of ``more`` that lie inside none of ``base``, nor inside another of their own, of the same kind."""
    kept, reach = [], dict.fromkeys(KINDS, 0)
    both = [(start, -end, False, kind) for kind, start, end in base] + [(start, -end, True, kind) for kind, start, end in more]
    for start, end, new, kind in sorted(both):
        if -end > reach[kind]:
            reach[kind] = -end
            if new:
                kept.append((kind, start, -end))
    return kept


def find_personal_data(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the plain identifiers, and the disguised ones.

    A plain pattern may match a fragment of a disguised identifier; both are given then.
    """
    found = [(identifiers(t), disguised(t)) for t in texts]
    return [(base, not_inside(more, base) if more else []) for base, more in found]


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, findings`` for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    A null or empty text has no findings. Whole texts are read, and repeated rows each get their row.
    """
    return add_findings(docs, find_personal_data, KINDS)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts and a digest of the plain findings, and all spans."""
    return summary(scan_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet")), KINDS)
