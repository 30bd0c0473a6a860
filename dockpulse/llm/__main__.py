from dockpulse.cli import main
from dockpulse.llm.commands import COMMANDS

if __name__ == "__main__":
    main(commands=COMMANDS)
