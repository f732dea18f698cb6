"""Pure Python reference implementations of the operators, written for clarity rather than speed."""

import math
from collections import defaultdict


def planar_distance(a, b):
    return math.sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)


def verdicts(fixes, max_speed=5.0):
    """Yield each fix with its verdict and its speed from the stake's last kept fix."""
    anchors = {}
    for fix in sorted(fixes, key=lambda fix: (fix.fix_date, fix.fix_id)):
        anchor = anchors.get(fix.stake_id)
        if anchor is not None and anchor.fix_date == fix.fix_date:
            yield fix, "DUPLICATE_DATE", None
            continue
        speed = (
            anchor
            and planar_distance(anchor, fix) / (fix.fix_date - anchor.fix_date).days
        )
        if speed is not None and speed > max_speed:
            yield fix, "OUTLIER", speed
        else:
            anchors[fix.stake_id] = fix
            yield fix, "KEPT", speed


def tracks(fixes, max_speed=5.0):
    """Return the kept fixes, grouped by stake."""
    fixes_by_stake = defaultdict(list)
    for fix, verdict, _ in verdicts(fixes, max_speed):
        if verdict == "KEPT":
            fixes_by_stake[fix.stake_id].append(fix)
    return fixes_by_stake


def douglas_peucker(track, tolerance):
    """Simplify a track with the recursive Douglas-Peucker algorithm."""
    if len(track) < 3:
        return track
    first, last = track[0], track[-1]
    dx, dy = last.x - first.x, last.y - first.y

    def distance_to_segment(fix):
        fraction = (
            ((fix.x - first.x) * dx + (fix.y - first.y) * dy) / (dx * dx + dy * dy)
            if dx or dy
            else 0
        )
        fraction = min(1, max(0, fraction))
        return math.sqrt(
            (fix.x - first.x - fraction * dx) ** 2
            + (fix.y - first.y - fraction * dy) ** 2
        )

    split_index = max(
        range(1, len(track) - 1), key=lambda i: distance_to_segment(track[i])
    )
    if distance_to_segment(track[split_index]) <= tolerance:
        return [first, last]
    return douglas_peucker(track[: split_index + 1], tolerance)[:-1] + douglas_peucker(
        track[split_index:], tolerance
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for node in sorted(nodes):
        frontier = [node]
        while frontier:
            current = frontier.pop()
            if current not in labels:
                labels[current] = node
                frontier.extend(neighbours[current])
    return labels
