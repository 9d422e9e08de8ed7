SELECT export_id, file_seq, row_seq, asset,
       list_max(ports) - list_min(ports) AS port_spread, cyl_spread
FROM {{sample_ports}}
