SELECT asset, counter, cycle_length, cycles, service_reading,
       if(record_id IS NULL, 0, service_reading - service_reading * cycles - done_target) AS shift,
       meter - cycle_length * cycles - shift AS cycle_position
FROM {{counter_cycles}}
