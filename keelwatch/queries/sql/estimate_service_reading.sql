SELECT asset, counter, service_reading FROM {{service_schedule_shift}}
