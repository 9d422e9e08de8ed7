SELECT export_id, file_seq, asset, channel, all_numeric FROM {{non_numeric_channels}}
