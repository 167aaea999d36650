"""Regex patterns for extracting laptop specs from titles and mapping them to hardware families.

All patterns are case-insensitive and can match anywhere in the text. In each list the first
matching pattern wins, so order matters. Patterns that start with a run of digits use a lookbehind
to anchor at its first digit, which finds the same match without rescanning from every digit.
"""

# Plausible laptop sizes, with inclusive bounds.
SCREEN_INCHES_RANGE = (10, 21)
RAM_GB_RANGE = (1, 128)

# RAM at or above its threshold is assumed to be storage; storage at or below its threshold, RAM.
SUSPECT_RAM_THRESHOLD_GB = 128
SUSPECT_STORAGE_THRESHOLD_GB = 64

# Strict patterns, applied to a title when its card is collected.
TITLE_RAM = r"(?<!\d)(\d+)\s?GB\s?RAM"
TITLE_STORAGE = r"(?<!\d)\d+\s?[TG]B\s?(?:SSD|HDD|NVMe)"
TITLE_SCREEN = r"""(?<!\d)(\d+(?:\.\d+)?)\s?[-"' ]?(?:inch|")"""
TITLE_PROCESSOR = r"(?:Intel\s?Core\s?i|Ryzen\s?)[3579][-\s\w]*|Apple\sM\d"
TITLE_GPU = r"(?:RTX|GTX|RX)\s?\d{3,4}|Intel\s?UHD"

# Looser fallback patterns, used during cleaning for sizes that are still missing.
LOOSE_RAM = r"(?:RAM\s*)?(?<!\d)\d+\s*GB?\s*(?:RAM|DDR|LPDDR)|RAM\s*\d+\s*G"
LOOSE_STORAGE = r"(?<!\d)\d+\s*[TG]B\s*(?:[A-Z0-9.]+\s*)?(?:SSD|HDD|NVMe)"
LOOSE_SCREEN = r'(\d{1,2}(?:\.\d)?)\s*(?:[-–]?\s*inch|["“”])'

# Patterns for processor names in titles.
PROCESSOR_PATTERNS = (
    r"Apple\s+M[1-5](?:\s+(?:Pro|Max|Ultra|Air))?",
    r"Intel\s+Core\s+Ultra\s+[579]\s+\w+",
    r"Intel\s+Core\s+i[3579][-\s]\d{4,5}[A-Z]*",
    r"Intel\s+Core\s+i[3579](?=[-\s,/|])",
    r"Intel\s+Core\s+[5-9]\s+\d{3,6}[A-Z]*",
    r"Intel\s+Core\s+Ultra\s+\d+",
    r"AMD\s+Ryzen\s+(?:AI\s+)?[3579]\s+\w+",
    r"AMD\s+Ryzen\s+AI\s+MAX\+?\s*\d*",
    r"Ryzen\s+[3579]\s+\w+",
    r"Intel\s+Celeron\s+\w+",
    r"Intel\s+Pentium\s+\w+",
    r"Snapdragon\s+X(?:\s+\w+)?",
    r"Intel\s+N\d{3,4}",
    r"AMD\s+A\d[-\s]\d+\w*",
)

# Patterns for GPU names in titles.
GPU_PATTERNS = (
    r"NVIDIA\s+GeForce\s+RTX\s*\d{4}\s*(?:Ti|Super)?",
    r"NVIDIA\s+GeForce\s+GTX\s*\d{4}\s*(?:Ti)?",
    r"NVIDIA\s+GeForce\s+MX\s*\d+",
    r"GeForce\s+RTX\s*\d{4}\s*(?:Ti|Super)?",
    r"RTX\s*\d{4}\s*(?:Ti|Super)?",
    r"GTX\s*\d{4}\s*(?:Ti)?",
    r"AMD\s+Radeon\s+RX\s*\d{4}[MS]?",
    r"AMD\s+Radeon\s+(?:Graphics|\d+\w*)",
    r"Radeon\s+R[0-9]\s+Graphics",
    r"Intel\s+Arc\s+\w+",
    r"Intel\s+Iris\s+Xe\s*(?:Graphics)?",
    r"Intel\s+Iris\s+Plus\s*(?:Graphics)?",
    r"Intel\s+UHD\s+(?:Graphics\s*)?\d*",
    r"Intel\s+HD\s+Graphics\s*\d*",
)

# Processor families as (pattern, label) pairs.
PROCESSOR_FAMILIES = (
    (r"apple\s+m1\b", "Apple M1"),
    (r"apple\s+m2\b", "Apple M2"),
    (r"apple\s+m3\b", "Apple M3"),
    (r"apple\s+m4\s+pro", "Apple M4 Pro"),
    (r"apple\s+m4\b", "Apple M4"),
    (r"apple\s+m5\b", "Apple M5"),
    (r"intel\s+core\s+ultra\s+9", "Intel Core Ultra 9"),
    (r"intel\s+core\s+ultra\s+7", "Intel Core Ultra 7"),
    (r"intel\s+core\s+ultra\s+5", "Intel Core Ultra 5"),
    (r"ultra\s+9", "Intel Core Ultra 9"),
    (r"ultra\s+7", "Intel Core Ultra 7"),
    (r"ultra\s+5", "Intel Core Ultra 5"),
    (r"core\s+i9", "Intel Core i9"),
    (r"core\s+i7", "Intel Core i7"),
    (r"core\s+i5", "Intel Core i5"),
    (r"core\s+i3", "Intel Core i3"),
    (r"intel\s+core\s+[79]\b", "Intel Core 7/9"),
    (r"intel\s+core\s+5\b", "Intel Core 5"),
    (r"ryzen\s+ai\s+max", "AMD Ryzen AI MAX"),
    (r"ryzen\s+(?:ai\s+)?9", "AMD Ryzen 9"),
    (r"ryzen\s+(?:ai\s+)?7", "AMD Ryzen 7"),
    (r"ryzen\s+(?:ai\s+)?5", "AMD Ryzen 5"),
    (r"ryzen\s+(?:ai\s+)?3", "AMD Ryzen 3"),
    (r"intel\s+celeron", "Intel Celeron"),
    (r"intel\s+pentium", "Intel Pentium"),
    (r"intel\s+n\d{3}", "Intel N-series"),
    (r"snapdragon", "Snapdragon X"),
    (r"amd\s+a[0-9]", "AMD A-series"),
)

# GPU families as (pattern, label) pairs.
GPU_FAMILIES = (
    (r"RTX\s*50[0-9]{2}", "NVIDIA RTX 50-series"),
    (r"RTX\s*40[0-9]{2}", "NVIDIA RTX 40-series"),
    (r"RTX\s*30[0-9]{2}", "NVIDIA RTX 30-series"),
    (r"RTX\s*20[0-9]{2}", "NVIDIA RTX 20-series"),
    (r"MX\s*\d{3}", "NVIDIA GeForce MX"),
    (r"GTX\s*\d{4}", "NVIDIA GTX"),
    (r"Radeon\s+RX\s*\d{4}", "AMD Radeon RX"),
    (r"AMD\s+Radeon\s+(?:Graphics|R[0-9]|8\d{3})", "AMD Radeon Integrated"),
    (r"Radeon\s+R[0-9]\s+Graphics", "AMD Radeon Integrated"),
    (r"Intel\s+Arc", "Intel Arc"),
    (r"Intel\s+Iris\s+Xe", "Intel Iris Xe"),
    (r"Intel\s+Iris\s+Plus", "Intel Iris Plus"),
    (r"Intel\s+UHD", "Intel UHD Graphics"),
    (r"Intel\s+HD\s+Graphics", "Intel HD Graphics"),
)

PATTERNS_BY_SPEC = {"processor": PROCESSOR_PATTERNS, "gpu": GPU_PATTERNS}
FAMILIES_BY_SPEC = {"processor": PROCESSOR_FAMILIES, "gpu": GPU_FAMILIES}

# GPU families with these prefixes are dedicated rather than integrated.
DEDICATED_GPU_PREFIXES = ("NVIDIA", "AMD Radeon RX")
