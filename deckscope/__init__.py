"""deckscope: balance analytics for a deck-based card battle game, on Apache Spark.

Raw battle logs land as nested Parquet batches or JSON API responses.  The
library validates and deduplicates them, normalises them into six warehouse
tables (players, battles, decks, cards, deck_cards, participations) and answers
win-rate, deck, synergy and meta questions with DataFrame and Structured
Streaming jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
