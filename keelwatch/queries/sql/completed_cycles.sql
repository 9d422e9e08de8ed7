SELECT asset, counter, cycles FROM {{service_schedule_shift}}
