"""Default log header aliases, used when a fleet has no ``header_aliases`` table."""

from keelwatch.channels import (
    CYLINDERS,
    EXHAUST_PORTS,
    GENERATOR_PHASES,
    SUPPLIED_SPREAD,
)

# The headers that loggers use for each standard channel, in priority order. The last entry is
# the channel's short name, used in settings workbooks and stored CSV histories.
ACCEPTED_HEADERS = {
    "ts": ["Sample Time", "Timestamp"],
    "load_pct": [
        "Engine Load Factor [%]",
        "Engine Percent Load At Current Speed [%]",
        "Load",
    ],
    "rpm": ["Engine Speed [RPM]", "RPM"],
    "coolant_temp": ["Engine Coolant Temperature [Deg. C]", "Coolant_Temp"],
    "oil_press": [
        "Engine Oil Pressure [kPa]",
        "Engine Oil Pressure 1 [kPa]",
        "Oil_Press",
    ],
    "oil_temp": ["Engine Oil Temperature [Deg. C]", "Oil_Temp"],
    "batt": [
        "Battery Voltage [volts]",
        "Battery Potential / Power Input 1 [volts]",
        "Batt",
    ],
    "boost": [
        "Boost Pressure [kPa]",
        "Engine Intake Manifold #1 Pressure [kPa]",
        "Boost",
    ],
    "fuel_rate": [
        "Fuel Consumption Rate [L/hr]",
        "Engine Fuel Rate [L/hr]",
        "Fuel Consumption Rate",
        "Fuel_Rate",
    ],
    "exh_l": [
        "Left Exhaust Temperature [Deg. C]",
        "Engine Exhaust Manifold Bank 1 Temperature 1 [Deg. C]",
        "EXH_L",
    ],
    "exh_r": [
        "Right Exhaust Temperature [Deg. C]",
        "Engine Exhaust Manifold Bank 2 Temperature 1 [Deg. C]",
        "EXH_R",
    ],
    "total_fuel": ["Total Fuel [L]", "Engine Total Fuel Used [L]", "Total_Fuel"],
    "smh": [
        "Run Hours [Hrs]",
        "Run Hours [Hours]",
        "Engine Run Hours [Hrs]",
        "Engine Run Hours [Hours]",
        "Total Time [Hours]",
        "Total Operating Hours [Hours]",
        "Engine Total Hours of Operation [Hours]",
        "Engine Total Hours of Operation [Hrs]",
        "Total Operating Hours [Hrs]",
        "Total Time [Hrs]",
        "PLE Run Hours [Hours]",
        "PLE Run Hours [Hrs]",
        "SMH",
    ],
    "fuel_press": [
        "Fuel Pressure [kPa]",
        "Engine Fuel Delivery Pressure [kPa]",
        "Fuel_Press",
    ],
    "crank_press": ["Crankcase Pressure [kPa]", "Crank_Press"],
    "aftercooler_temp": [
        "Engine Intercooler Temperature [Deg. C]",
        "Aftercooler Temperature [Deg. C]",
        "Aftercooler_Temp",
    ],
    "inlet_air_temp": ["Inlet Air Temperature [Deg. C]", "Inlet_Air_Temp"],
    "latitude": ["Latitude [Degrees]", "Latitude"],
    "longitude": ["Longitude [Degrees]", "Longitude"],
    "vessel_speed": ["Speed [km/h]", "Vessel_Speed"],
    "heading": ["Heading [Degrees]", "Heading"],
}

CHANNEL_BY_SHORT_NAME = {
    headers[-1]: channel for channel, headers in ACCEPTED_HEADERS.items()
}

# Channels that are reported when missing from a log.
ESSENTIAL_CHANNELS = (
    "ts",
    "load_pct",
    "rpm",
    "coolant_temp",
    "oil_press",
    "fuel_rate",
    "exh_l",
    "exh_r",
    "total_fuel",
    "smh",
)

# The extra channels of each profile. Loggers write the cylinder number with or without a space.
PROFILE_CHANNELS = {
    "cylinder": [
        *EXHAUST_PORTS.values(),
        *(
            f"Cylinder #{space}{cylinder} Transformer Secondary Output Voltage Percentage [%]"
            for space in (" ", "")
            for cylinder in CYLINDERS
        ),
        SUPPLIED_SPREAD,
    ],
    "electrical": [
        "Generator Average Line-Neutral AC RMS Voltage [volts]",
        *GENERATOR_PHASES["voltage"],
        "Generator Average Line-Line AC RMS Voltage [volts]",
        *(
            f"Generator Phase {pair} Line-Line AC RMS Voltage [volts]"
            for pair in ("AB", "BC", "CA")
        ),
        "Generator Average AC RMS Current [amps]",
        *GENERATOR_PHASES["current"],
        "Generator Average AC Frequency [Hz]",
    ],
}


def default_header_aliases() -> list[tuple]:
    """Return the standard and profile aliases as rows of a ``header_aliases`` table."""
    standard_aliases = [
        (header, channel, priority, channel in ESSENTIAL_CHANNELS, None)
        for channel, headers in ACCEPTED_HEADERS.items()
        for priority, header in enumerate(headers, start=1)
    ]
    profile_aliases = [
        (channel, channel, 1, False, profile)
        for profile, channels in PROFILE_CHANNELS.items()
        for channel in channels
    ]
    return standard_aliases + profile_aliases
