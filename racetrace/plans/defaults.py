"""Default values for plan parameters."""

YEAR = 2023
LOCATION = "Port Avelune"
BASE_URL = "https://feed.timing.example/v1/"

# Number of cars and teams on a full grid.
CARS = 20
TEAMS = 10

# Models are trained on seasons before this year and evaluated on the rest.
FIRST_HELD_OUT_YEAR = 2024
