"""Journal layout: folders, settings notes and the keys parsed from each."""

# Folders that hold dated notes: morning check-ins, the gym log, and the watch's daily export.
DAYS = "Days"
WORKOUTS = "Workouts"
HEALTH = "Health"
DATED_FOLDERS = (DAYS, WORKOUTS, HEALTH)

# Output folder for rendered dashboards.
DASHBOARDS = "Dashboards"

# Notes in the journal root that hold the current weekly plan and nutrition targets.
PLAN_NOTE = "Plan.md"
GOALS_NOTE = "Goals.md"

# Front-matter keys of day notes, watch notes, the plan and the goals.
RATINGS = ("energy", "mood", "gut")
CHECKIN_KEYS = (*RATINGS, "sleep_h")
HEALTH_KEYS = ("sleep_h", "resting_hr", "steps")
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
TARGETS = ("kcal_training", "protein_training", "kcal_rest", "protein_rest")

# Source note and keys for each setting that has a history table.
SETTING_NOTES = {"plan": PLAN_NOTE, "goals": GOALS_NOTE}
SETTINGS = {"plan": WEEKDAYS, "goals": TARGETS}

# Plan entries that denote a rest day.
REST_WORDS = ("rest", "off", "-")

# Substrings of a watch workout's name that identify strength training, in English and Polish.
STRENGTH_PATTERN = "strength|siłow"
