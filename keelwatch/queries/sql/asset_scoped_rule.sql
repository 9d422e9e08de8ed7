WITH listed AS (SELECT asset FROM asset_rules WHERE kind = 'profile' AND target_name = 'cylinder')
SELECT export_id, file_seq, row_seq, asset,
       coalesce(exh_l, CASE WHEN asset IN (FROM listed) THEN list_max(ports) END) AS exh_l
FROM {{sample_ports}}
