"""Banded bit-parallel edit distance (Myers 1999, in the diagonal form of Hyyrö 2003)."""

from os.path import commonprefix


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Only the band of the edit matrix within ``max_edits`` of the diagonal is computed, one column
    at a time. ``vp`` and ``vn`` are the vertical delta vectors: bit b is set if the cell b rows
    below the top of the band is, respectively, one more or one less than the cell above it.
    """
    if abs(len(first) - len(second)) > max_edits:
        return False
    for _ in ("start", "end"):
        prefix_len = len(commonprefix([first, second]))
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    shorter, longer = sorted((first, second), key=len)

    band_mask = (1 << 2 * max_edits + 1) - 1
    distance = len(longer) - len(shorter)
    final_diagonal_bit = 1 << max_edits + distance
    vn = (1 << max_edits) - 1
    vp = band_mask ^ vn
    # Map each character to its row bitmask and column as of the last time it entered the band.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(shorter)):
        if next_char := longer[column + max_edits : column + max_edits + 1]:
            mask, last_column = char_masks.get(next_char, (0, column))
            char_masks[next_char] = (
                mask >> column - last_column | 1 << 2 * max_edits,
                column,
            )
        if column < 0:
            continue
        mask, last_column = char_masks.get(shorter[column], (0, column))
        match_mask = mask >> column - last_column
        diagonal_zero = (((match_mask & vp) + vp) ^ vp | match_mask | vn) & band_mask
        distance += not diagonal_zero & final_diagonal_bit
        if distance > max_edits:
            return False
        hp = vn | ~(diagonal_zero | vp)
        hn = diagonal_zero & vp
        vp = (hn | ~(diagonal_zero >> 1 | hp)) & band_mask
        vn = diagonal_zero >> 1 & hp
    return True
