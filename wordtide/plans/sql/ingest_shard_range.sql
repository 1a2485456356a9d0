SELECT shard, member, line FROM ngram_lines WHERE shard BETWEEN 0 AND 33
