"""Randomly generated fake credentials in common formats, independent of the tagger's training examples."""

import base64
import json
import random
import string

_BASE62 = string.ascii_letters + string.digits


def make_fake_credential(seed):
    """Return ``(template, credential)``, where the template is a line with a ``{}`` placeholder for the credential."""
    rng = random.Random(seed)

    def random_string(length, alphabet=_BASE62):
        return "".join(rng.choices(alphabet, k=length))

    def encode_jwt_part(**fields):
        return (
            base64.urlsafe_b64encode(json.dumps(fields).encode()).decode().rstrip("=")
        )

    keys = [
        f"demo_{random_string(36)}",
        f"fake_test_{random_string(24)}",
        f"bot-{random_string(11, string.digits)}-{random_string(12, string.digits)}-{random_string(24)}",
        f"Made{random_string(35, _BASE62 + '-_')}",
        random_string(40, _BASE62 + "/+"),
        f"{encode_jwt_part(alg='HS256', typ='JWT')}.{encode_jwt_part(sub=random_string(8), exp=rng.getrandbits(31))}.{random_string(43)}",
    ]
    key_templates = [
        'client = Client("{}")',
        "# old value: {}",
        'headers = {"Authorization": "Bearer {}"}',
        "--key {} -v",
    ]
    password = rng.choice(
        ["Sunflower", "marmalade", "Harbour", "trombone"]
    ) + random_string(rng.randint(2, 4), string.digits)
    short_key = rng.choice([random_string(20), random_string(32, "0123456789ABCDEF")])
    return rng.choice(
        [
            (rng.choice(key_templates), rng.choice(keys)),
            (rng.choice(key_templates), rng.choice(keys)),
            (rng.choice(["signingKey = '{}'", "SERVICE_AUTH: {}"]), short_key),
            (
                'URL = "mysql://app:{}@db.example.net:3306/shop"',
                rng.choice([password, random_string(14)]),
            ),
            (
                rng.choice(
                    ['login(user="ann", pwd="{}")', "# the passphrase is {} for now"]
                ),
                password,
            ),
        ]
    )
