SELECT DISTINCT asset FROM {{clean_log_samples}}
