"""URL filters: allow or block pages by their address.

Listed rules decide first: a rule holds for its host, all subdomains and every
path that starts with its own; the longest rule wins. Other URLs are judged by a
logistic regression on hashed character n-grams of host and path, trained on a
small labelled table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (rule, verdict); a rule is a host and the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

BUCKETS = 1 << 14
GRAM_SIZES = (3, 4, 5)

#: Made-up URLs to learn from: typical addresses of spam and adult pages, and of ordinary ones.
BLOCKED_URLS = """
cheap-pills.test/buy /order-now/cheap-viagra casino-bonus.test/free-spins /online-casino/jackpot best-casino.test/win
free-money.test/claim /get-rich-quick/earn-cash spam-farm.test/links /link-farm/backlinks buy-followers.test/instagram
xxx-videos.test/watch /porn/free-xxx adult-dating.test/hot-singles /sex-chat/live payday-loans.test/apply-now
/fast-loans/no-credit-check replica-watches.test/rolex /fake-watches/cheap-replica diet-pills.test/lose-weight-fast
/miracle-diet/buy-pills lottery-winner.test/claim-prize /you-won/free-prize poker-bets.test/bonus /sports-betting/free-bets
crypto-doubler.test/double-your-coins /free-bitcoin/claim cracked-software.test/keygen /warez/serial-keys-crack
essay-writers.test/buy-essay /cheap-essays/order-now clickbait.test/you-wont-believe /shocking/doctors-hate-this
www.cheap-tickets-scam.test/en/31 spam-links.test/en/208.html m.casino-royal.test/fr/77 www.hot-pills.test/de/90/
buy-pills.test/en/5 www.spam-blog.test/es/63 cheap-loans.test/en/412 xxx-cams.test/fr/8 free-casino.test/de/123
cheap-meds.test/no-prescription /pharmacy/cheap-pills-online slots-win.test/casino /free-slots/big-win
online-pharmacy.test/cheap-meds /buy-viagra/no-prescription free-casino-spins.test/jackpot /casino/win-free-money
hot-singles.test/adult-chat /adult/xxx-videos sex-cams.test/watch-free /free-porn/videos earn-money-fast.test/claim
/get-rich/free-bitcoin fake-rolex.test/buy-replica /replica/cheap-rolex-watches loans-fast.test/no-credit /payday/apply-now
spam-seo.test/buy-backlinks /buy/instagram-followers free-prize.test/winner /lottery/claim-free-prize
keygen-crack.test/serial-keys /cracked/free-software bet-bonus.test/free-bets /poker/online-betting-bonus
""".split()
ALLOWED_URLS = """
news.test/2024/05/election-results /articles/climate-report blog.test/posts/garden-notes /en/123 www.library.test/catalogue
/books/history-of-rome university.test/courses/biology /research/papers/42 docs.test/guide/install /manual/chapter-3
museum.test/exhibitions/painting /art/collections m.weather.test/forecast/berlin /maps/region recipes.test/soup/onion
/cooking/bread-with-herbs sports.test/results/football /league/table/2023 city.test/council/minutes /services/parking
health.test/advice/sleep /conditions/common-cold science.test/physics/light /space/planets/mars forum.test/thread/991
/questions/how-to-fix-a-bike shop.test/tables/oak /products/lamp-12 travel.test/guides/norway /trains/timetable
music.test/concerts/spring /albums/review film.test/reviews/drama /interview/director schools.test/term-dates
www.garden-journal.test/posts/spring /guide/garden-soil library.test/books/history /catalogue/research-papers
news-journal.test/articles/climate /news/2023/election climate-science.test/research/report /science/articles/space
www.city-museum.test/art /exhibitions/history-of-film weather-maps.test/region/berlin /forecast/norway
music-review.test/albums /concerts/review cooking-school.test/recipes/bread /recipes/soup-with-herbs
health-guide.test/advice/cold /guide/sleep-advice football-league.test/results /sports/league/results
docs-library.test/manual/install /docs/guide/chapter-2 travel-blog.test/posts/norway-trains /travel/guides/berlin
/en/814.html /fr/57 /de/301/ /es/12 blog.journal.test/fr/1 www.magazine.test/en/77 m.paper.test/es/640 /index.html
""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"(?s)^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule and its verdict, as a struct; null if none fits."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def gram_buckets(host: str, path: str) -> np.ndarray:
    """Hash buckets of the character n-grams of host and path, which have separate ones."""
    found = []
    for side, part in enumerate((host, path)):
        codes = np.frombuffer(f"^{part}$".encode(), np.uint8).astype(np.uint64)
        for size in GRAM_SIZES:
            if len(codes) >= size:
                grams = np.full(len(codes) - size + 1, 2 * size + side, np.uint64)
                for k in range(size):
                    grams = (grams ^ codes[k:len(codes) - size + 1 + k]) * np.uint64(0x100000001B3)
                found.append((grams ^ (grams >> np.uint64(29))) % np.uint64(BUCKETS))
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.zeros(0, np.int64)


def train_url_model(labelled: list[tuple[str, str, int]], steps: int = 200, rate: float = 0.5,
                    decay: float = 1e-3) -> np.ndarray:
    """Weights by bucket, and a bias at the end, from ``(host, path, blocked)``; full-batch gradient descent."""
    grams = [gram_buckets(host, path) for host, path, _ in labelled]
    owner, flat = np.repeat(np.arange(len(grams)), [len(g) for g in grams]), np.concatenate(grams)
    share = 1 / np.sqrt(np.array([max(1, len(g)) for g in grams]))
    truth, weights = np.array([y for *_, y in labelled], float), np.zeros(BUCKETS + 1)
    for _ in range(steps):
        raw = share * np.bincount(owner, weights[flat], len(grams)) + weights[-1]
        error = (1 / (1 + np.exp(-raw)) - truth) / len(grams)
        slope = np.bincount(flat, (error * share)[owner], BUCKETS + 1)
        slope[-1] = error.sum()
        weights -= rate * (slope * 10 + decay * weights)
    return weights


def labelled_urls() -> list[tuple[str, str, int]]:
    """The built-in examples as ``(host, path, blocked)``; those without a host only teach paths."""
    return [(host, slash + path, label) for label, urls in ((1, BLOCKED_URLS), (0, ALLOWED_URLS))
            for host, slash, path in (u.partition("/") for u in urls)]


def judge_urls(pages: DataFrame, weights: np.ndarray, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each row of ``pages`` (``page_id``, ``url``; others are ignored).

    ``score`` is the model's probability that the page should be blocked; from 0.5 up the model blocks. A
    null or malformed URL has an empty host and path and no evidence against it, so it is allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                grams = gram_buckets(host, path) if host or path else np.zeros(0, np.int64)
                raw = weights[grams].sum() / np.sqrt(len(grams)) + weights[-1] if len(grams) else -30.0
                scores.append(float(1 / (1 + np.exp(-raw))))
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    kind = dict(parts.dtypes)["page_id"]
    scored = parts.mapInArrow(score, f"page_id {kind}, host string, path string, score double")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    scored = scored.withColumn("found", found)
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), train_url_model(labelled_urls()))
