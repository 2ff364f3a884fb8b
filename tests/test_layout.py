"""How participations lie in their files."""

from deckscope.plans.warehouse import warehouse_for
from tests.conftest import data_dir


def test_participations_of_a_file_are_sorted_by_player(spark):
    rows = warehouse_for(spark, data_dir("sf0.001")).participations.select(
        "_metadata.file_path", "_metadata.row_index", "player_id").collect()
    assert len(rows) > 500
    files = {}
    for path, _, player in sorted(rows):
        files.setdefault(path, []).append(player)
    assert all(players == sorted(players) for players in files.values())
