"""HMAC-SHA256 (RFC 2104) as a column expression."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(spark: SparkSession, key: bytes, message: Column) -> Column:
    """Return the lowercase hex HMAC of the binary ``message``.

    The key is passed as data rather than as a literal to keep it out of explain output and event logs.
    """
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def build_padded_key(pad: int) -> Column:
        block = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return spark.createDataFrame(pa.table({"padded_key": [block]})).scalar()

    inner_digest = F.unhex(F.sha2(F.concat(build_padded_key(_INNER_PAD), message), 256))
    return F.sha2(F.concat(build_padded_key(_OUTER_PAD), inner_digest), 256)
