"""Synthetic training data to bootstrap the URL classifier. All URLs use reserved example domains.

Only common blocklist keywords are covered. Add your own labelled URLs for better results.
"""

from __future__ import annotations

import json
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keywords typical of gambling, adult, pharmacy, advertising, fraud and piracy sites.
BLOCKED_WORDS = (
    "casino poker bet bets betting jackpot slots roulette lottery gambling "
    "adult porn xxx sex escort nude camgirls "
    "pills viagra cialis steroids meds "
    "ads adserver track tracker popup clicks spam backlinks "
    "scam phishing malware payday giveaway "
    "warez torrent crack keygen pirate"
).split()
BENIGN_WORDS = (
    "news daily journal wiki docs library museum university school science health travel recipes garden music sports "
    "weather history forum city theatre books maps photo energy nation theory other north station research "
    "learning home family market open green river table online world teaching fishing clothing cooking publishing"
).split()
# Words common to both blocked and benign sites.
NEUTRAL_WORDS = "best top my the free cheap win club hub zone now 24 shop farm".split()

_DOMAINS = ["example.com", "example.org", "example.net", "example", "test", "invalid"]


def generate_synthetic_urls(
    spark: SparkSession, n_examples: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``(url, blocked)`` rows. The two classes differ only by a blocked keyword in the host or path."""
    rng = Random(seed)
    rows = [
        {"url": _generate_url(rng, i % 5 < 2), "blocked": i % 5 < 2}
        for i in range(n_examples)
    ]
    rows_array = F.from_json(
        F.lit(json.dumps(rows)), "array<struct<url: string, blocked: boolean>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def _generate_url(rng: Random, blocked: bool) -> str:
    def sample_word() -> str:
        if rng.random() < 0.6:
            return rng.choice(BENIGN_WORDS + NEUTRAL_WORDS)
        return "".join(
            rng.choices("eeettaaooiinnsshhrrdlcumwfgypb", k=rng.randint(1, 9))
        )

    host_words = [sample_word() for _ in range(rng.randint(1, 2))]
    path_words = [sample_word() for _ in range(rng.choice([0, 0, 1, 2]))]
    if blocked:
        target_words = path_words if path_words and rng.random() < 0.6 else host_words
        target_words[rng.randrange(len(target_words))] = rng.choice(BLOCKED_WORDS)
    subdomain = rng.choice(["", "", "www.", "m.", "blog."]) + rng.choice(
        ["-", "-", ""]
    ).join(host_words)
    language = rng.choice([[], ["en"], ["de"], ["fr"], ["es"]])
    page = rng.choice(["", "{}", "{}/", "{}.html", "index.php"]).format(
        rng.randrange(10 ** rng.randint(1, 5))
    )
    return "/".join(
        [f"https://{subdomain}.{rng.choice(_DOMAINS)}", *language, *path_words, page]
    )
