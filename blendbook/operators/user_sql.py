"""Run user-supplied SQL in a sandbox restricted to one layer of the feature panel."""

import json
import re
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Table name that a script uses to query its layer.
LAYER_TABLE = "features"
# Scripts use ANSI SQL: invalid casts raise an error, and double quotes delimit identifiers.
STANDARD_SQL_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.parser.escapedStringLiterals": "false",
    "spark.sql.caseSensitive": "false",
}
QUOTED_OR_SEMICOLON = re.compile(
    r"""('[^']*'|"[^"]*"|`[^`]*`|--[^\r\n]*|/\*.*?\*/)|;""", re.DOTALL
)

# Operators in an analysed Spark plan that only transform their input rows.
ALLOWED_OPERATORS = {
    "Aggregate",
    "CTERelationDef",
    "CTERelationRef",
    "Distinct",
    "Except",
    "Expand",
    "Filter",
    "Generate",
    "GlobalLimit",
    "Intersect",
    "Join",
    "LateralJoin",
    "LocalLimit",
    "LocalRelation",
    "Offset",
    "OneRowRelation",
    "Project",
    "RebalancePartitions",
    "Repartition",
    "RepartitionByExpression",
    "ResolvedHint",
    "ResolvedInlineTable",
    "Sample",
    "Sort",
    "SubqueryAlias",
    "Union",
    "UnionLoop",
    "UnionLoopRef",
    "Window",
    "WithCTE",
}
BUILT_IN_EXPRESSION_PREFIX = "org.apache.spark.sql.catalyst.expressions."
# Built-in expressions that call code outside Spark.
FORBIDDEN_EXPRESSIONS = {
    "CallMethodViaReflection",
    "TryReflect",
    "ScalaUDF",
    "PythonUDF",
    "PythonUDAF",
    "PythonUDTF",
}


class ScriptValidationError(ValueError):
    """Raised when a script is not a single query over its own layer."""


def _iter_plan_nodes(tree: object) -> Iterator[dict]:
    """Yield all operators and expressions in a JSON query plan, including those in subqueries."""
    if isinstance(tree, dict):
        if "class" in tree and "num-children" in tree:
            yield tree
        tree = list(tree.values())
    if isinstance(tree, list):
        for child in tree:
            yield from _iter_plan_nodes(child)


def _get_node_type(node: dict) -> str:
    return node["class"].rpartition(".")[2]


def _is_allowed(node: dict) -> bool:
    if node["class"].startswith(BUILT_IN_EXPRESSION_PREFIX):
        return _get_node_type(node) not in FORBIDDEN_EXPRESSIONS
    if _get_node_type(node) == "View":
        # In a new session, the layer's temp view is the only view without a database.
        return "database" not in node["desc"]["identifier"]
    return _get_node_type(node) in ALLOWED_OPERATORS


def _to_spark_sql(script: str, semicolon_replacement: str) -> str:
    """Replace unquoted semicolons, and double backslashes in strings so Spark does not treat them as escapes."""

    def rewrite_token(match: re.Match) -> str:
        return (
            match[0].replace("\\", "\\\\")
            if match[0].startswith("'")
            else match[1] or semicolon_replacement
        )

    return QUOTED_OR_SEMICOLON.sub(rewrite_token, script)


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the caller's configuration but not its temporary views or functions."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | STANDARD_SQL_CONF).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


class Sandbox:
    """Runs any number of scripts against one layer, exposed to them as `table_name`.

    Spark's parser checks that a script is a single query. The query is then analysed in a separate session
    against a placeholder with the layer's schema, so any other table or file it references appears in the plan.
    """

    def __init__(self, layer: DataFrame, table_name: str):
        spark = layer.sparkSession
        global_view = f"layer_{uuid.uuid4().hex}"
        self._table = table_name
        self._trial = _create_isolated_session(spark)
        self._real = _create_isolated_session(spark)
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in layer.dtypes
        )
        self._trial.sql(f"SELECT {null_columns}").createTempView(table_name)
        layer.createGlobalTempView(global_view)
        self._real.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{global_view}"
        ).createTempView(table_name)
        spark.catalog.dropGlobalTempView(global_view)

    def run(self, script: str | None) -> DataFrame:
        """Validate the script and return its result, or return the layer itself if `script` is None."""
        if script is None:
            return self._real.table(self._table)
        if "${" in script:
            raise ScriptValidationError(
                "A script may not substitute settings or environment variables."
            )
        # Only a query parses after DESCRIBE QUERY or inside parentheses, so commands are never executed.
        query = f"SELECT * FROM (\n{_to_spark_sql(script, ' ')}\n)"
        try:
            self._trial.sql(f"DESCRIBE QUERY {_to_spark_sql(script, ';')}")
            plan = self._trial.sql(query)._jdf.queryExecution().analyzed()
        except AnalysisException as error:
            reason = str(error).strip().splitlines()[0]
            raise ScriptValidationError(
                f"Not a query over the table {self._table!r}: {reason}"
            ) from error
        disallowed = {
            _get_node_type(node)
            for node in _iter_plan_nodes(json.loads(plan.toJSON()))
            if not _is_allowed(node)
        }
        if disallowed:
            raise ScriptValidationError(
                f"The script reaches outside its layer through {', '.join(sorted(disallowed))}."
            )
        return self._real.sql(query)


def run_script(script: str | None, layer: DataFrame) -> DataFrame:
    """Run a query with `layer` exposed as the table "features". Return `layer` if the script is None or blank."""
    return (
        Sandbox(layer, LAYER_TABLE).run(script) if script and script.strip() else layer
    )
