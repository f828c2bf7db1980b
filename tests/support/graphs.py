"""Reference implementations of graph metrics, using adjacency dicts of node -> neighbour -> weight."""

from collections import Counter, defaultdict


def build_adjacency(edges):
    graph = defaultdict(dict)
    for src, dst, weight in edges:
        graph[src][dst] = graph[dst][src] = weight
    return dict(graph)


def find_reachable(graph, start, allowed):
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(graph[stack.pop()]) & allowed - visited
        visited |= unvisited
        stack += unvisited
    return visited


def core_numbers(graph):
    degrees = {node: len(neighbours) for node, neighbours in graph.items()}
    cores = {}
    level = 0
    while degrees:
        node = min(degrees, key=degrees.get)
        cores[node] = level = max(level, degrees.pop(node))
        for nbr in graph[node].keys() & degrees.keys():
            degrees[nbr] -= 1
    return cores


def modularity(graph, community):
    internal_weight, strengths = 0, Counter()
    for node, neighbours in graph.items():
        strengths[community[node]] += sum(neighbours.values())
        internal_weight += sum(
            weight
            for nbr, weight in neighbours.items()
            if community[nbr] == community[node]
        )
    total = strengths.total()
    return internal_weight / total - sum(
        (strength / total) ** 2 for strength in strengths.values()
    )


def betweenness(graph):
    scores = dict.fromkeys(graph, 0.0)
    for source in graph:
        levels, visited = [{source: 1}], {source}
        while levels[-1]:
            path_counts = Counter()
            for node, count in levels[-1].items():
                for nbr in graph[node].keys() - visited:
                    path_counts[nbr] += count
            visited |= path_counts.keys()
            levels.append(path_counts)
        successor_coeffs = {}
        for level in reversed(levels[1:]):
            dependency_per_path = {
                node: sum(
                    successor_coeffs[nbr]
                    for nbr in graph[node].keys() & successor_coeffs.keys()
                )
                for node in level
            }
            for node, count in level.items():
                scores[node] += count * dependency_per_path[node]
            successor_coeffs = {
                node: 1 / count + dependency_per_path[node]
                for node, count in level.items()
            }
    num_pairs = max((len(graph) - 1) * (len(graph) - 2), 1)
    return {node: score / num_pairs for node, score in scores.items()}
