"""Secret scans: passwords, access keys and tokens in texts.

Three fixed patterns find assignments, access keys and long hexadecimal
strings. A small character-level convolutional network then reads every other
long token, with the text around it, and adds those that look like secrets. It
runs in NumPy inside the tasks. A key may end a long path, so long
tokens are read in overlapping windows up to their ends; the highest score counts.

The network is trained on labelled findings. A held-out part of them calibrates
its scores and sets the threshold: the highest that still finds the required
share of the secrets.
"""

from __future__ import annotations

import base64
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.spans import Span, add_findings, covered, joined, parts_outside, summary
from vitrine.llm.text_arrays import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
MIN_CANDIDATE = 16
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_CANDIDATE},}}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "secret")

CONTEXT, INSIDE, WIDTH, FILTERS = 24, 48, 5, 24
SIGNS = 129
MIN_RECALL = 0.98
N_LABELLED = 8000
#: Parts of ordinary words in a few languages; long harmless tokens are made of them.
WORD_PARTS = """
able about access account action active after agent align allow analy answer array assert attach auto back band bar base
beat begin berg betrieb bild binary block board body book bound branch break bring buffer build burg button call cancel
care case cess change channel char check child city class clean client close code collect color com comment common
communi compare complete con config connect content context contra control convert copy count create current custom data
date debug decode default define delete depart depend der des dev dialog direct dis display distri docu down draw drive
echo edit elec element empty encode end engine enter entry equal error escape event every exact except exchange execute
exist expand export express extend extra fact fail feature field file filter find first fix flag flow fold follow font
force form found frame free friend from function general generate gesell get global govern grand graph group guide haft
hand handle hard hash head health heit help high history home hook house hyper icon ident image import in index info init
input inside insert install inter internal isch item job join jour keep keit kenn key kind know label lang large last
layout lead learn left legal length letter level lib lich light like limit line link list load local lock log long look
machine mail main make manage map mark market match matter max member memory ment menu merge message meta method micro
mode model module monitor mount move multi music name nation native ness net network new next night node note number
object off offset ologi open operat option order organi other out output over owner pack page pair panel para parent
parse part pass patch path pattern pay people per perform person phone photo place plan play plugin point policy port
position power pre prefix present press print private pro process product profile program project property protocol
public pull push query queue quick quiet random range rate raw read real record recht reduce refer region register
release remote remove rend replace report request require reset resource response rest result return right role room root
round route rule run safe sample save scan schaft schema school science scope screen script search second section select
self send sense serial server service session set setting shape share sheet shell short show side sign simple single size
sleep small social socket sort source space special split stack stage stand start state station status step stop storage
store stream street string struct style sub submit success suffix summer super support switch symbol sync system table
tag target task team temp template term test text theme thing think thread through time tion title toggle tool top total
touch track trade train trans travel tree trigger type ultra under ung uni unit unter up update upload url use user util
valid value var vector ver version video view visible visit voll wait walk warn watch water web week weight wert while
white width wind window wirt with word work world wrap write year young zahl zeit zero zone zug
""".split()


def base_secrets(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each pattern; those that are too short are dropped."""
    return ([("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
            + [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
            + [("hex", *m.span()) for m in HEX.finditer(text)])


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """Stretches of up to ``INSIDE`` characters that cover a candidate; each overlaps the next by half or more."""
    last = max(start, end - INSIDE)
    return [(at, min(at + INSIDE, end)) for at in (*range(start, last, INSIDE // 2), last)]


def window_codes(text: str, start: int, end: int) -> np.ndarray:
    """Character codes of a window of up to ``INSIDE`` characters and ``CONTEXT`` on each side; 0 is padding."""
    codes = np.zeros(2 * CONTEXT + INSIDE, np.int64)
    before, inside, after = text[max(0, start - CONTEXT):start], text[start:end][:INSIDE], text[end:end + CONTEXT]
    for at, part, shift in ((CONTEXT - len(before), before, 1), (CONTEXT, inside, SIGNS), (CONTEXT + INSIDE, after, 1)):
        codes[at:at + len(part)] = [min(ord(c), 127) + shift for c in part]
    return codes


@dataclass
class SecretModel:
    """One convolution over character codes, the maximum over positions, and a linear output.

    ``kernel[k, c]`` holds the filters' weights of code ``c`` at offset ``k``. ``scale`` and ``shift``
    calibrate the output to a probability; candidates from ``threshold`` up count as secrets.
    """

    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response, and where it is."""
        places = codes.shape[1] - WIDTH + 1
        response = sum(self.kernel[k][codes[:, k:k + places]] for k in range(WIDTH))
        best = response.argmax(1)
        return np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0] + self.bias, 0), best

    def scores(self, codes: np.ndarray) -> np.ndarray:
        raw = np.concatenate([self.pooled(codes[i:i + 512])[0] @ self.out for i in range(0, len(codes), 512)] or [[]])
        return 1 / (1 + np.exp(-np.clip(self.scale * raw + self.shift, -30, 30)))


def labelled_findings(n: int = N_LABELLED, seed: int = 11) -> list[tuple[str, int, int, int]]:
    """Made-up findings ``(text, start, end, is_secret)`` in the usual formats of secrets and of harmless tokens.

    Some tokens stand in a path. Of a long token one window is given, which is secret if it holds the whole
    secret or half a window of it, as some window of each secret does.
    """
    rng = random.Random(seed)
    pick = lambda chars, k: "".join(rng.choices(chars, k=k))
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    word = lambda: "".join(rng.choices(WORD_PARTS, k=rng.choice([1, 1, 2])))
    cased = lambda: rng.choice([str.lower, str.upper, str.title])
    words = lambda k, by: by.join(word() for _ in range(k))
    secrets = [
        lambda: pick(lower + upper + digits, rng.randint(20, 48)),
        lambda: base64.b64encode(rng.randbytes(rng.randint(15, 40))).decode(),
        lambda: base64.urlsafe_b64encode(rng.randbytes(rng.randint(15, 40))).decode().rstrip("="),
        lambda: f"{pick(lower, 2)}{rng.choice('_-')}{pick(lower, 4)}_{pick(lower + upper + digits, 24)}",
        lambda: pick("0123456789ABCDEF", rng.choice([24, 32, 40, 64])),
        lambda: pick(upper + digits, rng.randint(18, 32)),
        lambda: pick(lower + upper + digits, rng.randint(16, 20)),
        lambda: pick(lower + upper, rng.randint(16, 48)),
        lambda: pick(rng.choice([lower, upper]), rng.randint(20, 48)),
    ]
    harmless = [
        lambda: f"{words(rng.randint(2, 5), rng.choice('-_/'))}{rng.choice('-_/')}{rng.randint(1, 2030)}",
        lambda: f"{rng.randint(1990, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}-{words(2, '-')}",
        lambda: pick(digits, rng.randint(16, 20)),
        lambda: "-".join(pick(digits, 4) for _ in range(4)),
        lambda: f"{word()}{rng.randint(1, 99)}/{words(3, '/')}",
        lambda: words(3, "") + str(rng.randint(1, 999)),
        lambda: cased()("".join(rng.choices(WORD_PARTS, k=rng.randint(3, 7)))),
        lambda: word() + "".join(word().title() for _ in range(rng.randint(2, 5))),
        lambda: rng.choice("-_/").join(map(cased(), (word() for _ in range(rng.randint(3, 7))))),
        lambda: pick("-=_/+", 1) * rng.randint(16, 80),
        lambda: "=" * rng.randint(8, 20) + str(rng.randint(1, 99)) + "=" * rng.randint(8, 20),
    ]
    leads = ["", " ", "key: ", "auth=", "bearer ", "credentials ", "see ", "at ", "id ", '"', "file ", "https://", "("]
    rows = []
    for i in range(n):
        part = rng.choice(secrets if i % 2 else harmless)()
        path = words(rng.randint(1, 14), "/") + "/" if rng.random() < 0.3 else ""
        token = path + part + ("/" + words(rng.randint(1, 5), "/") if rng.random() < 0.1 else "")
        before = words(rng.randint(0, 6), " ") + " " + rng.choice(leads)
        if len(token) >= 16:
            start, end = rng.choice(windows(len(before), len(before) + len(token)))
            at = len(before) + len(path)
            held = max(0, min(end, at + len(part)) - max(start, at))
            if i % 2 == 0 or held == 0 or held >= min(len(part), INSIDE // 2):
                rows.append((f"{before}{token}{rng.choice(['', ' ', chr(34), '. ', ')'])} {words(4, ' ')}",
                             start, end, int(i % 2 and held > 0)))
    return rows


def train_secret_model(findings: list[tuple[str, int, int, int]], min_recall: float = MIN_RECALL, steps: int = 500,
                       rate: float = 0.02, seed: int = 1) -> SecretModel:
    """Fit, calibrate and set the threshold; every fifth finding is held out for the last two."""
    rng = np.random.default_rng(seed)
    codes = np.stack([window_codes(t, s, e) for t, s, e, _ in findings])
    labels = np.array([y for *_, y in findings], float)
    held = np.arange(len(labels)) % 5 == 0
    model = SecretModel(rng.normal(0, 0.1, (WIDTH, 2 * SIGNS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS))
    params = [model.kernel, model.bias, model.out]
    means, spreads = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    rows, filters = np.flatnonzero(~held), np.arange(FILTERS)
    for step in range(1, steps + 1):
        batch = rng.choice(rows, min(128, len(rows)), replace=False)
        hidden, best = model.pooled(codes[batch])
        error = (1 / (1 + np.exp(-hidden @ model.out)) - labels[batch]) / len(batch)
        back = error[:, None] * model.out * (hidden > 0)
        kernel = np.zeros_like(model.kernel)
        for k in range(WIDTH):
            np.add.at(kernel[k], (np.take_along_axis(codes[batch], best + k, 1), filters), back)
        for p, slope, m, v in zip(params, (kernel, back.sum(0), error @ hidden), means, spreads):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    raw, truth = model.pooled(codes[held])[0] @ model.out, labels[held]
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(model.scale * raw + model.shift, -30, 30))) - truth
        model.scale -= 0.05 * float(np.mean(error * raw))
        model.shift -= 0.05 * float(np.mean(error))
    secret = np.sort(model.scores(codes[held])[truth == 1])
    model.threshold = float(min(secret[int((1 - min_recall) * len(secret))], 0.9))
    return model


def find_secrets(texts: list[str], model: SecretModel) -> list[tuple[list[Span], list[Span]]]:
    """For each text the findings of the patterns, and those that the network adds elsewhere.

    Where a pattern's finding is part of a longer token, the network reads what is left of the token on either side.
    """
    base = [base_secrets(t) for t in texts]
    more: list[list[Span]] = [[] for _ in texts]
    taken = [joined(spans) for spans in base]
    parts = [(i, ("secret", *part), window) for i, t in enumerate(texts) for m in CANDIDATE.finditer(t)
             for part in parts_outside(*m.span(), taken[i]) if part[1] - part[0] >= MIN_CANDIDATE
             for window in windows(*part)]
    for at in range(0, len(parts), 4096):
        part = parts[at:at + 4096]
        scores = model.scores(np.stack([window_codes(texts[i], *window) for i, _, window in part]))
        for (i, span, _), score in zip(part, scores):
            if score >= model.threshold and span not in more[i][-1:]:
                more[i].append(span)
    return list(zip(base, more))


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id, findings`` for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    A null or empty text has no findings. Whole texts are read, and repeated rows each get their row.
    """
    return add_findings(docs, lambda texts: find_secrets(texts, model), KINDS)


def mask_secrets(docs: DataFrame, model: SecretModel, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, and ``n_chars``, if there, brought up to date."""
    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            for i, (base, more) in enumerate(find_secrets([t or "" for t in texts], model)):
                if base or more:
                    texts[i] = covered(texts[i], base + more, mask)
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))

    masked = docs.mapInArrow(replace, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else masked


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts and a digest of the pattern findings, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return summary(scan_secrets(docs, train_secret_model(labelled_findings())), BASE_KINDS)
