SELECT h.seq, h.chain_id, h.number, h.hash, h.parent_hash, p.hash AS known_hash, p.seq AS known_seq
FROM headers h JOIN headers p ON p.chain_id = h.chain_id AND p.number = h.number - 1 AND p.seq < h.seq
QUALIFY p.seq = max(p.seq) OVER (PARTITION BY h.seq) AND p.hash != h.parent_hash
