"""Native Spark SQL expression builders.

Every function in this package takes a SQL string, usually a column name, and returns a SQL string for `selectExpr`,
`where` or `F.expr`. Spark parses a whole expression in one call, whereas building the larger ones from Column
operators takes thousands of calls into the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for DataFrame methods that do not accept SQL strings, such as `agg`."""
    return [F.expr(expression) for expression in expressions]


def sql_string_list(*values: str) -> str:
    """Format values as a comma-separated list of escaped SQL string literals."""
    # Escape "{" as well, or Spark would substitute a config value for "${name}".
    escapes = str.maketrans({char: f"\\{char}" for char in "\\'{"})
    return ", ".join(f"'{value.translate(escapes)}'" for value in values)


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`; Spark skips subexpression elimination in lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str) -> str:
    """Wrap `value` in a single-row generator so that downstream filters do not re-evaluate it."""
    return f"explode(array({value}))"
