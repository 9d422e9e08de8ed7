"""Sensor channel names."""

# Channels present as columns in every history table, in schema order.
STANDARD_CHANNELS = (
    "load_pct",
    "rpm",
    "coolant_temp",
    "oil_press",
    "oil_temp",
    "batt",
    "boost",
    "fuel_rate",
    "exh_l",
    "exh_r",
    "total_fuel",
    "smh",
    "fuel_press",
    "crank_press",
    "aftercooler_temp",
    "inlet_air_temp",
    "latitude",
    "longitude",
    "vessel_speed",
    "heading",
)

# Cumulative counters: run hours and litres of fuel consumed.
COUNTERS = ("smh", "total_fuel")

# Channels that describe the vessel rather than the engine.
NAVIGATION_CHANNELS = ("latitude", "longitude", "vessel_speed", "heading")

# Health parameters tracked in trend reports. exh_diff is derived from exh_l and exh_r.
TREND_PARAMETERS = (
    "batt",
    "boost",
    "coolant_temp",
    "crank_press",
    "exh_diff",
    "exh_l",
    "exh_r",
    "fuel_press",
    "fuel_rate",
    "inlet_air_temp",
    "oil_press",
    "oil_temp",
)

# Extra channels use their log headers as names and are kept only for the matching engine profile.
CYLINDERS = range(1, 17)
EXHAUST_PORTS = {
    port: f"Engine Exhaust Gas Port {port} Temperature [Deg. C]" for port in CYLINDERS
}
SUPPLIED_SPREAD = "Diff_Temp_Cilindro"
GENERATOR_PHASES = {
    "current": [f"Generator Phase {phase} AC RMS Current [amps]" for phase in "ABC"],
    "voltage": [
        f"Generator Phase {phase} Line-Neutral AC RMS Voltage [volts]"
        for phase in "ABC"
    ],
}
