"""Secrets in texts: what looks like one by itself, and parts that do so only together.

A cloud account's key has an identifier, a secret and often an endpoint. An identifier
is plain to see; a long random string or an address is not, and reporting each would
bury the real ones. Such weak candidates are reported only where an identifier stands
within the same scope of some hundred characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.llm.spans import by_document, find_spans

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
STRONG = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}+", "hex": "(?<![0-9a-f])[0-9a-f]{24,}+"}
WEAK = {"key": "(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])",
        "endpoint": r"(?<![A-Za-z0-9])https?://[A-Za-z0-9.-]++(?::[0-9]++)?"}
KINDS = [*STRONG, *WEAK]


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 scope: int = 300) -> DataFrame:
    """``doc_id`` and ``spans`` for each document, in order of position.

    Kinds: ``assign`` (a name such as password, a sign and at least six characters),
    ``access`` (an access key identifier), ``hex`` (24 or more lower-case hexadecimal
    digits), and near an ``access`` span, at most ``scope`` characters away, ``key`` (40
    random characters) and ``endpoint`` (a web address's host). Null and empty texts have
    none; repeated rows each get their own. Other columns are not read.
    """
    found = find_spans(documents, STRONG | WEAK, id_column, text_column)
    long_enough = F.length(F.regexp_extract("hit", ASSIGNED, 1)) >= 6
    strong = found.where(F.col("kind").isNull() | F.col("kind").isin("access", "hex")
                         | ((F.col("kind") == "assign") & long_enough))
    # Scopes are found through cells as long as a scope: an identifier is filed under all that its
    # scope touches, a candidate under all that it touches itself, so those within a scope share one.
    def cells(begin, end):
        return F.explode(F.sequence(F.floor(begin / scope), F.floor(end / scope)))

    access = found.where("kind = 'access'").select(
        F.col("row").alias("near"), F.col("start").alias("from"), F.col("end").alias("to"),
        cells(F.col("start") - scope, F.col("end") + scope).alias("cell"))
    mixed = F.col("hit").rlike("[0-9]") & F.col("hit").rlike("[a-z]") & F.col("hit").rlike("[A-Z]")
    weak = found.where((F.col("kind") == "endpoint") | ((F.col("kind") == "key") & mixed)).withColumn(
        "own", cells(F.col("start"), F.col("end")))
    linked = weak.join(access, (F.col("row") == F.col("near")) & (F.col("own") == F.col("cell"))
                       & (F.col("start") - F.col("to") <= scope) & (F.col("from") - F.col("end") <= scope), "left_semi")
    linked = linked.dropDuplicates(["row", "kind", "start"])
    return by_document(strong.unionByName(linked.drop("own")), KINDS)
