-- Packets to or from port 53.
SELECT * FROM dns_packets WHERE src_port = 53 OR dst_port = 53
