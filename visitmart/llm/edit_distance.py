"""Bounded edit distance using Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003)."""

from os.path import commonprefix


def within_edit_distance(source: str, target: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between the strings, in code points, is at most ``max_distance``."""
    if abs(len(source) - len(target)) > max_distance:
        return False
    for _ in ("prefix", "suffix"):
        common_length = len(commonprefix([source, target]))
        source = source[common_length:][::-1]
        target = target[common_length:][::-1]

    # Bit b represents row ``column - max_distance + b`` of the DP matrix, so the band moves down one row per column.
    band_mask = (2 << 2 * max_distance) - 1
    last_row_bit = 1 << 2 * max_distance
    final_diagonal = 1 << max_distance + len(source) - len(target)
    distance = abs(len(source) - len(target))
    vert_neg = (1 << max_distance) - 1
    vert_pos = band_mask ^ vert_neg
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = char_masks.get(char, (0, column))
        return mask >> column - last_column

    for column in range(-max_distance, len(target)):
        if next_char := source[column + max_distance : column + max_distance + 1]:
            char_masks[next_char] = (
                get_match_mask(next_char, column) | last_row_bit,
                column,
            )
        if column < 0:
            continue
        match_mask = get_match_mask(target[column], column)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal
        if distance > max_distance:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True
