"""Column -> Column helpers built only from Spark's built-in expressions."""

from placeframe.functions.coordinates import point_ewkt, scale_coordinate, six_decimals
from placeframe.functions.maps import (add_last_wins_maps, last_wins_map, map_to_json,
                                       sorted_map_json)
from placeframe.functions.copy_text import copy_field, copy_line

__all__ = [
    "point_ewkt", "scale_coordinate", "six_decimals", "add_last_wins_maps", "last_wins_map",
    "map_to_json",
    "sorted_map_json", "copy_field", "copy_line",
]
