"""Column expression helpers shared by several operators."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, pmod, shiftrightunsigned, xxhash64


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal column from nested lists and dictionaries. The optimiser parses it once."""
    return from_json(lit(json.dumps(value)), data_type)


def hash_bucket(num_buckets: int | Column, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in [0, num_buckets) that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value uniformly distributed in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
