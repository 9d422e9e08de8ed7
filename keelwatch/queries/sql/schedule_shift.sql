SELECT asset, counter, shift FROM {{service_schedule_shift}}
