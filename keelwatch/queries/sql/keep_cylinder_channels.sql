SELECT * EXCLUDE (profile) FROM {{extra_channel_readings}} WHERE profile = 'cylinder'
