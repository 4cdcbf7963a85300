"""Paging tokens and chain partitions.

A Stellar ledger's paging token is ``sequence * 2^32``; transactions, operations and
effects add offsets below ``2^32``.  Tokens exceed ``2^53``, so they are always handled as
exact 64-bit integers and never pass through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEDGER_TOKEN_SHIFT = 32
LEDGER_TOKEN_STEP = 1 << LEDGER_TOKEN_SHIFT

# Partitioning of each chain's history: Hedera in runs of 3,600 blocks counted from block 0,
# Stellar in runs of 720 ledgers counted from ledger 2.
HEDERA_PARTITION_SIZE = 3600
HEDERA_ORIGIN = 0
STELLAR_PARTITION_SIZE = 720
STELLAR_ORIGIN = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_of(paging_token: Column | str) -> Column:
    """The integer token of ``"<token>"`` or ``"<token>-<order>"``."""
    return F.substring_index(_col(paging_token), "-", 1).try_cast("bigint")


def order_of(paging_token: Column | str) -> Column:
    """The integer order of ``"<token>-<order>"`` (null when there is none)."""
    c = _col(paging_token)
    return F.when(F.instr(c, "-") > 0, F.substring_index(c, "-", -1).try_cast("int"))


def ledger_of_token(token: Column | str) -> Column:
    """Ledger sequence holding a token: ``token div 2^32``."""
    return F.shiftright(_col(token), LEDGER_TOKEN_SHIFT)


def ledger_token(sequence: Column | str) -> Column:
    """A ledger's own paging token, ``sequence * 2^32`` (cast first: shifting an int wraps)."""
    return F.shiftleft(_col(sequence).cast("bigint"), LEDGER_TOKEN_SHIFT)


def partition_start(height: Column | str, size: int, origin: int = 0) -> Column:
    """First height of the fixed-size partition holding ``height``: origin + ((h - origin) div size) * size."""
    h = _col(height).cast("bigint")
    steps = F.floor((h - F.lit(origin)) / F.lit(size)).cast("bigint")
    return F.lit(origin).cast("bigint") + steps * F.lit(size).cast("bigint")


def hedera_partition(number: Column | str) -> Column:
    return partition_start(number, HEDERA_PARTITION_SIZE, HEDERA_ORIGIN)


def stellar_partition(sequence: Column | str) -> Column:
    return partition_start(sequence, STELLAR_PARTITION_SIZE, STELLAR_ORIGIN)
