"""Constants for the categorical codes in the accident data that the jobs rely on."""

# Injury severity (`grav`).
UNINJURED = 1
KILLED = 2
HOSPITALISED = 3
SLIGHTLY_INJURED = 4
SEVERITIES = (UNINJURED, KILLED, HOSPITALISED, SLIGHTLY_INJURED)
SERIOUS = (KILLED, HOSPITALISED)
SEVERITIES_DESCENDING = (KILLED, HOSPITALISED, SLIGHTLY_INJURED, UNINJURED)

# Road user category (`catu`).
OCCUPANTS = (1, 2)
PEDESTRIAN = 3

# Safety equipment (`secu1`).
NO_EQUIPMENT = 0
BELT = 1
HELMET = 2

# Vehicle categories (`catv`).
CARS_AND_VANS = (7, 10)
MOTORCYCLES_AND_MOPEDS = (2, 31, 33)
BICYCLES_AND_SCOOTERS = (1, 50)
HEAVY_VEHICLES = (14, 17, 21, 37)

# Road surface condition (`surf`).
WET = 2

# Road types (`catr`) that have a road number and kilometre posts.
NUMBERED_ROADS = (1, 2, 3)

# Sentinel for "not recorded" in any coded column.
NOT_RECORDED = -1
