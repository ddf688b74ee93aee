"""Default configuration for corpus preparation."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm.mixing import MixtureLevel
from roadtoll.llm.urls import ALLOW, BLOCK

N_SHARDS = 64

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

# Unlisted sources default to the "web" domain.
SOURCES_BY_DOMAIN = {
    "news": ["src8", "src9", "src10", "src11", "src12"],
    "books": ["src13", "src14", "src15", "src16"],
    "science": ["src17", "src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 0.40, "news": 0.20, "books": 0.20, "science": 0.20}
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05

SECRET_CONFIG_KEY = "spark.roadtoll.pseudonym.secret"
_DEMO_SECRET = "public, for trial runs only"

log = logging.getLogger(__name__)


def build_url_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(URL_RULES, "host string, path string, verdict string")


def map_source_to_domain() -> Column:
    branches = (
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in SOURCES_BY_DOMAIN.items()
    )
    return F.coalesce(*branches, F.lit("web"))


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the mixture hierarchy: domains, then languages, then equally weighted sources."""
    return [
        MixtureLevel(map_source_to_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def get_pseudonym_secret(spark: SparkSession) -> str:
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo the pseudonyms of this run.",
            SECRET_CONFIG_KEY,
        )
    return secret or _DEMO_SECRET
