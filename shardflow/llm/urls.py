"""URL filter: rules by host and path, else naive Bayes over the words of the address.

Host names join words without spaces.  A unigram model splits them: of all ways
to cut a name, the Viterbi search takes the likeliest.  Multinomial naive Bayes
then scores the words of host and path as wanted or unwanted.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardflow.llm.executors import serve_package

#: Host and path prefix to verdict; the longest that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Words that mark unwanted sites: gambling, adult, advertising and doubtful offers.
UNWANTED = (
    "adult adserver ads advert affiliate banner bet bets betting bingo casino clickbait escort gambling jackpot "
    "lottery nude payday pills poker popup porn roulette sex slots spam sportsbook track tracker tracking viagra wager xxx"
).split()
LONGEST_WORD = 24


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path starts ``path``, or null."""

    def fits(rule: str) -> Column:
        site, slash, start = rule.partition("/")
        return ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)

    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


def split_name(name: str, costs: dict[str, float], total: float) -> list[str]:
    """The likeliest way to cut ``name`` into words; unknown words cost more the longer they are."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            cost = costs.get(name[start:end], math.log(total) + 2.5 * (end - start))
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def word_costs(texts: DataFrame, column: str, share: float = 1e-6) -> tuple[dict[str, float], float]:
    """Negative log-probability of every word that makes up at least ``share`` of all in ``column``, and the number of words.

    At most ``1 / share`` words can do so, which bounds what the driver and the tasks hold.
    """
    plain = F.translate(F.regexp_replace(column, "<[^>]*>", " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = texts.select(F.explode(F.regexp_extract_all(plain, F.lit("([a-z]{2,24})"), 1)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 1
    counts = {r.word: r.n for r in words.where(F.col("n") >= share * total).collect()}
    for word in UNWANTED:
        counts[word] = max(counts.get(word, 0), 1e-4 * total)
    return {w: math.log(total / n) for w, n in counts.items()}, float(total)


def address_words(pages: DataFrame, costs: dict[str, float], total: float) -> DataFrame:
    """All columns of ``pages`` with ``words``, those of the ``host`` and the ``path``."""
    shared = pages.sparkSession.sparkContext.broadcast((costs, total))
    names = pages.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, list[str]] = {}
        for batch in batches:
            found = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                words = []
                for name in re.findall("[a-z]+", f"{host} {path.lower()}"):
                    if name not in memo:
                        if len(memo) > 200_000:
                            memo.clear()
                        memo[name] = split_name(name, *shared.value)
                    words += memo[name]
                found.append(words)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.string()))], [*names, "words"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema]
    return pages.mapInArrow(rows, ", ".join([*kinds, "words array<string>"]))


def bayes_weights(pages: DataFrame, share: float = 1e-6) -> tuple[dict[str, float], float]:
    """Log-ratio of every frequent address word in unwanted and other pages, and that of the classes.

    Pages whose address holds one of :data:`UNWANTED` are the unwanted examples, so
    the words that go along with these count too.
    """
    unwanted = F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED)))
    classed = pages.select("words", F.coalesce(unwanted, F.lit(False)).cast("int").alias("bad"))
    sizes = classed.agg(F.sum("bad").alias("bad"), F.count("*").alias("all")).first()
    bad, good = (sizes.bad or 0) + 0.5, sizes["all"] - (sizes.bad or 0) + 0.5
    words = classed.select("bad", F.explode("words").alias("word")).groupBy("word").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    total = words.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("size")).first()
    n_bad, n_good = (total.bad or 0) + total["size"], (total.n or 0) - (total.bad or 0) + total["size"]
    rows = words.where(F.col("n") >= share * (total.n or 0)).collect()
    return {r.word: math.log((r.bad + 1) / n_bad * n_good / (r.n - r.bad + 1)) for r in rows}, math.log(bad / good)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """All columns of ``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``words`` and ``score``.

    The verdict is the rule's; where none fits, it is ``block`` if naive Bayes
    finds the address's words likelier unwanted (``score`` above 0), else
    ``allow``.  ``pages`` needs ``url`` and ``html``; a null url has no words and
    is judged by the share of unwanted pages alone.  Columns of those names are replaced.
    """
    serve_package(pages.sparkSession)
    costs, total = word_costs(pages, "html")
    pages = pages.drop("host", "path", "rule", "verdict", "words", "score", "html")
    split = address_words(pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}), costs, total)
    weights, prior = bayes_weights(split)
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(words: pa.Array) -> pa.Array:
        return pa.array([prior + sum(shared.value.get(w, 0.0) for w in x) for x in words.to_pylist()], pa.float64())

    verdict = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    judged = split.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules), "score": score("words")})
    return judged.withColumn("verdict", F.coalesce(verdict[F.col("rule")], F.when(F.col("score") > 0, "block").otherwise("allow")))


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its address."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "words", "score")
