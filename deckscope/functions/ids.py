"""Identifiers derived from content: battle ids, deck fingerprints, request paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def battle_id(time_text, team_tag, opponent_tag) -> Column:
    """Raw time text, first team tag and first opponent tag joined by '_'.

    Null when any part is null.  The id depends on whose log the battle came
    from: the same match seen from the other side has the tags swapped."""
    return F.concat(_col(time_text), F.lit("_"), _col(team_tag), F.lit("_"), _col(opponent_tag))


def canonical_battle_id(time_text, tag_a, tag_b) -> Column:
    """Like :func:`battle_id` but with the two tags in binary order, so both
    players' copies of one match share it."""
    a, b = _col(tag_a), _col(tag_b)
    return F.concat(_col(time_text), F.lit("_"), F.least(a, b), F.lit("_"), F.greatest(a, b))


def deck_hash(card_ids) -> Column:
    """Lowercase hex SHA-256 of the card ids written as decimal text, sorted as
    strings (binary order), repeats kept, joined by ','.  Card order in the list
    does not matter; an empty list hashes the empty string."""
    as_text = _col(card_ids).cast("array<string>")
    return F.sha2(F.array_join(F.array_sort(as_text), ","), 256)


def deck_id_from_hash(hash_hex) -> Column:
    """BIGINT surrogate key: the first 15 hex digits of the deck hash (60 bits)."""
    return F.conv(F.substring(_col(hash_hex), 1, 15), 16, 10).cast("long")


def bare_tag(tag) -> Column:
    """Player or clan tag with every '#' removed; nothing else changes."""
    return F.regexp_replace(_col(tag), "#", "")


def battlelog_path(tag) -> Column:
    """API request path of a player's battle log ('#' sent as %23)."""
    return F.concat(F.lit("players/%23"), bare_tag(tag), F.lit("/battlelog"))
