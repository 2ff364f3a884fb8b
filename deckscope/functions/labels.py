"""Report labels.  The label texts are the ones the game's balance reports have
always used, so downstream dashboards keep working; all comparisons are strict
and the first matching rule wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# balance_status labels: usage against effectiveness of a card.
OVERUSED_WEAK = "OVERUSED_WEAK"
OVERUSED_STRONG = "OVERUSED_STRONG"
UNDERUSED_STRONG = "UNDERUSED_STRONG"
UNDERUSED_WEAK = "UNDERUSED_WEAK"
BALANCED = "BALANCED"

# arena_status labels (Portuguese in the original reports): strong, weak, balanced.
ARENA_STRONG = "FORTE"
ARENA_WEAK = "FRACA"
ARENA_BALANCED = "EQUILIBRADA"

# relation labels for card pairs: strong synergy, moderate synergy, anti-synergy, neutral.
SYNERGY_STRONG = "SINERGIA_FORTE"
SYNERGY_MODERATE = "SINERGIA_MODERADA"
ANTI_SYNERGY = "ANTI_SINERGIA"
NEUTRAL = "NEUTRO"


def balance_status(usage_hundredths: Column, win_hundredths: Column) -> Column:
    """Label from rounded usage and win percentages, both given in hundredths."""
    u, w = usage_hundredths, win_hundredths
    return (
        F.when((u > 2000) & (w < 4500), F.lit(OVERUSED_WEAK))
        .when((u > 2000) & (w > 5500), F.lit(OVERUSED_STRONG))
        .when((u < 500) & (w > 5500), F.lit(UNDERUSED_STRONG))
        .when((u < 500) & (w < 4500), F.lit(UNDERUSED_WEAK))
        .otherwise(F.lit(BALANCED))
    )


def arena_status(win_hundredths: Column) -> Column:
    """Strength label from a rounded win percentage in hundredths."""
    return (
        F.when(win_hundredths > 5500, F.lit(ARENA_STRONG))
        .when(win_hundredths < 4500, F.lit(ARENA_WEAK))
        .otherwise(F.lit(ARENA_BALANCED))
    )


def relation(twice_bonus_hundredths: Column) -> Column:
    """Pair label from the unrounded bonus, given exactly as twice its hundredths."""
    b = twice_bonus_hundredths
    return (
        F.when(b > 2000, F.lit(SYNERGY_STRONG))
        .when(b > 1000, F.lit(SYNERGY_MODERATE))
        .when(b < -1000, F.lit(ANTI_SYNERGY))
        .otherwise(F.lit(NEUTRAL))
    )
