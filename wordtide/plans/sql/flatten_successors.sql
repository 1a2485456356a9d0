SELECT archive, w1, unnest(map_keys(successors)) AS w2, unnest(map_values(successors)) AS n FROM successor_maps
