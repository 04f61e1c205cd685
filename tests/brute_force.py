"""Brute-force reference implementations for logic that has no SQL reference query."""

import struct
from collections import defaultdict


def _build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for user, device in edges:
        adjacency["user", user].add(("device", device))
        adjacency["device", device].add(("user", user))
    return adjacency


def _distances(adjacency: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node].difference(distances):
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def find_clusters(edges) -> list[dict]:
    adjacency = _build_adjacency(edges)
    rows_by_user = {}
    for node_type, node_id in adjacency:
        if node_type == "user" and node_id not in rows_by_user:
            component = _distances(adjacency, (node_type, node_id))
            users = [
                member_id
                for member_type, member_id in component
                if member_type == "user"
            ]
            cluster = {
                "cluster_id": min(users, key=str.encode),
                "cluster_users": len(users),
                "cluster_devices": len(component) - len(users),
            }
            rows_by_user |= {user: {"user_id": user} | cluster for user in users}
    return list(rows_by_user.values())


def hops(edges, flagged_devices) -> list[dict]:
    adjacency, nearest = _build_adjacency(edges), {}
    for device in sorted(flagged_devices, key=str.encode):
        for (node_type, user), distance in _distances(
            adjacency, ("device", device)
        ).items():
            hop_count = (distance + 1) // 2
            if node_type == "user" and (
                user not in nearest or hop_count < nearest[user]["hops"]
            ):
                nearest[user] = {
                    "user_id": user,
                    "hops": hop_count,
                    "nearest_device": device,
                }
    return list(nearest.values())


def compute_risk_scores(
    edges, flagged_devices, iterations: int = 20
) -> dict[str, float]:
    adjacency = _build_adjacency(edges)
    seed_scores = {
        node: float(node[0] == "device" and node[1] in flagged_devices)
        for node in adjacency
    }
    scores = seed_scores
    for _ in range(iterations):
        scores = {
            node: 0.15 * seed_scores[node]
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbors)
            for node, neighbors in adjacency.items()
        }
    return {
        node_id: score
        for (node_type, node_id), score in scores.items()
        if node_type == "user"
    }


def _murmur3(data: bytes, seed: int) -> int:
    """Compute 32-bit Murmur3, sign-extending each tail byte and mixing it as a full block."""
    mask = 0xFFFFFFFF

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & mask

    state = seed
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state ^= rotate_left(block * 0xCC9E2D51 & mask, 15) * 0x1B873593 & mask
        state = rotate_left(state, 13) * 5 + 0xE6546B64 & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    return state ^ state >> 16


def stats_key(start_micros: int, locale: str | None) -> int:
    state = 42
    for bound in (start_micros, start_micros + 30_000_000):
        state = _murmur3(struct.pack("<q", bound), state)
    if locale is not None:
        state = _murmur3(locale.encode(), state)
    return state - (1 << 32) if state >> 31 else state


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
