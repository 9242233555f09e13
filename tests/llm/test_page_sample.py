"""The page labeller's sample, in a Spark session whose driver accepts little."""

from __future__ import annotations

import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession, functions as F
from settlewatch.llm.page_text import SAMPLE_PAGES, _sample_words

spark = (
    SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
    .config("spark.driver.maxResultSize", "12m").config("spark.sql.shuffle.partitions", "4").getOrCreate()
)
pages = spark.range(0, 12_800, 1, 128).select(F.concat(F.lit("<p>page"), "id", F.repeat(F.lit(" word"), 4_000)).alias("html"))
print("words:", len({w for w in _sample_words(pages, "html") if w.startswith("page")}) == SAMPLE_PAGES)
print("none:", _sample_words(pages.limit(0), "html"))
"""


def test_the_sample_fits_a_small_driver_whatever_the_partitions():
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, timeout=600)
    assert done.stdout.split("\n")[:2] == ["words: True", "none: ['text']"], done.stderr[-2000:]
