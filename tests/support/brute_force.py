"""Brute-force reference implementations for verifying the distributed algorithms."""


def find_connected_components(edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return {frozenset(component) for component in component_by_node.values()}


def group_by_label(pairs):
    """Group (member, label) pairs into sets of members that share a label."""
    members_by_label = {}
    for member, label in pairs:
        members_by_label.setdefault(label, set()).add(member)
    return {frozenset(group) for group in members_by_label.values()}


def is_one_edit_apart(left, right):
    """Return whether two strings differ by exactly one insertion, deletion or substitution."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )
